"""Synthetic shop data for seven users, small enough to verify attribution by hand."""

from pathlib import Path

TOUCHES = """\
log_id,User ID,Timestamp,Channel,Campaign
1,1,2025-02-10 09:00:00,Email,Winter Sale
2,1,2025-02-10 10:00:00,Search Ads,Retargeting
3,1,2025-02-10 11:00:00,Social Media,Discount Offer
4,1,2025-02-10 09:00:00,Email,Retargeting
5,2,2025-02-10 02:00:00,Referral,
6,3,2025-02-10 08:00:00,Display Ads,Brand Awareness
7,3,2025-02-11 08:00:00,Email,New Product Launch
8,4,2025-02-10 12:00:00,Search Ads,Winter Sale
9,4,2025-02-10 12:00:00,Direct Traffic,Organic_Direct
10,5,2025-02-11 09:00:00,Email,Flash Deal
11,6,2025-02-11 10:00:00,Podcast,Winter Sale
"""

ORDERS = """\
conversion_id,User ID,conversion_timestamp,revenue,status
101,1,2025-02-10 11:00:00,300.00,Completed
102,2,2025-02-10 03:00:00,50.00,Completed
103,3,2025-02-10 20:00:00,80.00,Completed
104,4,2025-02-10 13:00:00,40.00,Completed
105,4,2025-02-11 13:00:00,60.00,Completed
106,5,2025-02-11 10:00:00,70.00,Refunded
107,6,2025-02-11 11:00:00,20.00,Completed
108,7,2025-02-11 12:00:00,90.00,Completed
"""

SPEND = """\
channel,total_spend,impressions,clicks
Search Ads,100.00,1000,50
Social Media,200.00,4000,80
Display Ads,20.00,2000,10
Email,10.00,500,25
Referral,0.00,0,0
Direct Traffic,0.00,0,0
Affiliate,30.00,300,6
"""


def write_raw_exports(
    folder: Path, touches: str = TOUCHES, orders: str = ORDERS
) -> str:
    """Write the three raw CSV exports to ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    (folder / "web_touch_logs.csv").write_text(touches)
    (folder / "crm_conversions.csv").write_text(orders)
    (folder / "ad_spend_summary.csv").write_text(SPEND)
    return str(folder)
