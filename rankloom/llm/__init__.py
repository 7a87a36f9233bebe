"""Operators that turn crawled pages and documents into training data. Nothing else in rankloom imports them."""
