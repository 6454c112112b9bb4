"""The four gold-layer marts and the reports built on them.

Each mart aggregates *sales*, defined as silver line items excluding cancellations, so revenue is
gross. All anonymous buyers share one ID and count as a single customer.
"""
