"""Sales, discount, segment and employee analysis of a retailer's order lines."""
