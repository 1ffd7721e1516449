"""Default business taxonomy used by the operators."""

LOCAL_ZONE = "Asia/Kolkata"
COMPLETED = "Completed"
UNKNOWN_CAMPAIGN = "unknown"
UNKNOWN_STAGE = "Unknown"
DIRECT_CHANNEL = "Direct Traffic"

# The reported channels in display order, each with its type and group.
CHANNELS = {
    "Email": ("Owned", "CRM"),
    "Search Ads": ("Paid", "Performance"),
    "Social Media": ("Paid", "Awareness"),
    "Display Ads": ("Paid", "Awareness"),
    "Referral": ("Earned", "Referral"),
    "Direct Traffic": ("Organic", "Organic"),
}

# The funnel stage of each predefined campaign.
FUNNEL_STAGES = {
    "Brand Awareness": "Awareness",
    "New Product Launch": "Awareness",
    "Winter Sale": "Consideration",
    "Discount Offer": "Conversion",
    "Retargeting": "Conversion",
    "Organic_Direct": "Organic",
}

# Maps each rule-based attribution model's column prefix to its display name.
MODELS = {"first_touch": "First Touch", "last_touch": "Last Touch", "linear": "Linear"}
