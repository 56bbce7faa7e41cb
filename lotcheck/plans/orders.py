"""The same rules applied to another parent-child schema: orders and line items.

An example of how to define custom tables, here with typed columns and a composite key.
"""

from __future__ import annotations

from decimal import Decimal

from lotcheck.operators import rules
from lotcheck.operators.lookups import JoinKey
from lotcheck.schema import Field, Sheet, numeric_field_type

_ID = numeric_field_type("id", "bigint", "bigint")
_LINE_NUMBER = numeric_field_type("line number", "int", "int")
_AMOUNT = numeric_field_type("amount", "double", "decimal(28,2)")

ORDERS = Sheet(
    "orders", "o_orderkey", (Field("o_orderkey", _ID), Field("o_totalprice", _AMOUNT))
)
LINE_ITEMS = Sheet(
    "lineitem",
    "l_orderkey",
    (
        Field("l_orderkey", _ID),
        Field("l_linenumber", _LINE_NUMBER),
        Field("l_extendedprice", _AMOUNT),
    ),
)

ORDER_RULES = (
    rules.NegativeValues("negative_amounts", ORDERS, ("o_totalprice",)),
    rules.NegativeValues("negative_amounts", LINE_ITEMS, ("l_extendedprice",)),
    rules.MissingRequired("missing_amounts", ORDERS, ("o_totalprice",)),
    rules.MissingRequired("missing_amounts", LINE_ITEMS, ("l_extendedprice",)),
    rules.DuplicateKeys("duplicate_lines", LINE_ITEMS, ("l_orderkey", "l_linenumber")),
    rules.OrphanKeys(
        "orphan_lines",
        LINE_ITEMS,
        ("l_orderkey",),
        parent=JoinKey.of(ORDERS, "o_orderkey"),
    ),
    rules.TotalMismatch(
        "order_total_mismatches",
        ORDERS,
        ("o_orderkey",),
        column="o_totalprice",
        parts=JoinKey.of(LINE_ITEMS, "l_orderkey"),
        part_column="l_extendedprice",
        tolerance=Decimal("0.01"),
    ),
)
