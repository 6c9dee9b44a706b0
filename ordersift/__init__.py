"""Cleansing, publishing and monitoring an order feed with Apache Spark."""
