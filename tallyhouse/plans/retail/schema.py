"""Schemas of the retail exports. Order lines have no primary key, and their dates are strings."""

from dataclasses import replace

from tallyhouse.sources.spec import Field, TableSpec

# One row per order line, denormalized with the customer segment and product category.
ORDER_LINES = TableSpec(
    "retail_orders",
    (
        Field("order_id"),
        Field("order_date"),
        Field("ship_date"),
        Field("customer_id"),
        Field("segment"),
        Field("product_id"),
        Field("category"),
        Field("id_employee", "bigint"),
        Field("sales", "decimal(18,4)"),
        Field("profit", "decimal(18,4)"),
        Field("discount", "decimal(5,4)"),
    ),
)

# Star schema variant: an order line fact table with product and customer dimensions.
FACT_ORDER_LINES = replace(
    ORDER_LINES,
    fields=tuple(
        f for f in ORDER_LINES.fields if f.name not in ("segment", "category")
    ),
)
PRODUCTS = TableSpec.of_text("retail_products", "id category")
CUSTOMERS = TableSpec.of_text("retail_customers", "id segment")
