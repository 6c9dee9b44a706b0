"""Data quality metrics for the feed: cleansing rejections and repairs by reason, file and day."""
