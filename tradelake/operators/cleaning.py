"""Bronze-to-silver cleaning and other row-level clean-up.

The four silver rules are data (:mod:`tradelake.schemas`) applied by one
function, so every entity is cleaned the same way: drop rows missing a
required key, keep one row per unique key, drop columns, type dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import as_date
from tradelake.functions.text import lower_text, trim_spaces
from tradelake.operators.relational import dedupe_by_key, distinct_rows, drop_columns, require_keys
from tradelake.schemas import (
    CUSTOMERS_RULE,
    ORDER_ITEMS_RULE,
    PRODUCTS_RULE,
    SELLERS_RULE,
    CleaningRule,
)


def apply_rule(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Clean one bronze table by its rule; columns the rule does not name pass through."""
    kept = dedupe_by_key(require_keys(df, rule.required), rule.unique)
    kept = drop_columns(kept, rule.dropped)
    typed = {c: as_date(c, kept.schema[c].dataType) for c in rule.dates if c in kept.columns}
    return kept.withColumns(typed) if typed else kept


def clean_customers(df: DataFrame) -> DataFrame:
    """One row per non-null customer id; province dropped; birth and registration dates typed."""
    return apply_rule(df, CUSTOMERS_RULE)


def clean_order_items(df: DataFrame) -> DataFrame:
    """Items with an order, one row per item id (nulls one id, 0 an ordinary id), dates typed, campaign columns dropped."""
    return apply_rule(df, ORDER_ITEMS_RULE)


def clean_products(df: DataFrame) -> DataFrame:
    """One row per non-null product id; creation time dropped."""
    return apply_rule(df, PRODUCTS_RULE)


def clean_sellers(df: DataFrame) -> DataFrame:
    """One row per non-null seller id; province and fulfilment label dropped; join date typed."""
    return apply_rule(df, SELLERS_RULE)


def clean_user_accounts(df: DataFrame) -> DataFrame:
    """Trim names and e-mails (spaces only), lower-case e-mails, drop missing or malformed e-mails, collapse identical rows."""
    tidy = df.withColumns(
        {"name": trim_spaces("name"), "email": lower_text(trim_spaces("email"))}
    ).filter(F.col("email").contains("@"))
    return distinct_rows(tidy)


def check_table(df: DataFrame, table: str, required: Sequence[str], key: str | None) -> DataFrame:
    """One-row load check: required columns that are missing, row count and rows lacking the key.

    Only the row count and the null-key count touch the data, in a single
    aggregation; the column check reads the schema.
    """
    missing = sorted(c for c in required if c not in df.columns)
    null_keys = (
        F.count_if(F.col(key).isNull()).cast("long") if key in df.columns else F.lit(None).cast("long")
    )
    return df.agg(
        F.lit(table).alias("table_name"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
        F.count(F.lit(1)).alias("rows"),
        null_keys.alias("null_keys"),
    )
