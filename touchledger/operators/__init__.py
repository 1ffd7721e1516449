"""DataFrame transformations for cleaning, attribution and reporting.

Arguments follow a naming convention: ``log`` is the raw touch log, including duplicates, and
``touches`` is deduplicated. ``orders`` are CRM rows of any status, and ``conversions`` are
completed orders. Timestamps are in local wall-clock time unless documented otherwise.
"""
