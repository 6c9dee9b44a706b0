"""Reports over published orders. They count rows, so an order that was published twice counts twice."""
