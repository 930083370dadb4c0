"""Web-shop orders: profiling, issue detection, repair, deduplication and identity.

The raw orders hold every field as text, exactly as a tolerant CSV reader
yields them. Detection (the ``invalid_*`` predicates and the issue report) and
repair (:func:`repair_orders`) follow deliberately different rules: detection
reports what is wrong with the raw value, repair keeps only what it can read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.numbers import parse_date_any, parse_date_exact, parse_decimal
from refinery.functions.text import (
    canonicalize,
    clean_phone,
    email_is_invalid,
    normalize_email,
    phone_is_invalid,
    strict_email,
    strict_phone,
    strip_ws,
    title_case,
)
from refinery.operators.graph import connected_components
from refinery.operators.ids import forward_fill
from refinery.operators.profile import (
    approx_profile,
    categorical_profile,
    duplicate_count,
    duplicate_rows,
    null_counts,
    numeric_profile,
    schema_summary,
    value_counts,
)
from refinery.session import read_table, store_table, work_dir
from refinery.sources.csv_lines import parse_lines
from refinery.sources.files import write_csv

ORDER_COLUMNS = [
    "OrderID", "CustomerName", "Email", "Phone", "Country",
    "OrderDate", "Quantity", "Price", "CustomerAge", "OrderStatus",
]

# Country spellings folded together after title-casing; other values pass.
COUNTRY_ALIASES = {
    "Usa": "USA",
    "Us": "USA",
    "United States": "USA",
    "Gb": "UK",
    "United Kingdom": "UK",
    "Uk": "UK",
}

MEASURES = ["Quantity", "Price", "CustomerAge"]
TEXT_COLUMNS = ["CustomerName", "Email", "Phone", "Country", "OrderDate", "OrderStatus"]


def _trunc(d: Column) -> Column:
    """Truncate a double toward zero, keeping it a double."""
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("double")


# ---------------------------------------------------------------- repair


def repair_orders(raw: DataFrame) -> DataFrame:
    """Repair each column of each row; no row is added or removed.

    A quantity is cut to a whole number, and null if less than one unit is left.
    """
    qty = parse_decimal("Quantity")
    price = parse_decimal("Price")
    age = _trunc(parse_decimal("CustomerAge"))
    return raw.select(
        F.col("OrderID").try_cast("bigint").alias("OrderID"),
        strip_ws(title_case("CustomerName")).alias("CustomerName"),
        normalize_email("Email").alias("Email"),
        clean_phone("Phone").alias("Phone"),
        canonicalize(title_case(strip_ws("Country")), COUNTRY_ALIASES).alias("Country"),
        parse_date_exact("OrderDate").alias("OrderDate"),
        F.when(qty >= 1, qty).try_cast("int").alias("Quantity"),
        F.when(price > 0, price).alias("Price"),
        F.when(age.between(0, 120), age).cast("int").alias("CustomerAge"),
        F.col("OrderStatus"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Repaired orders with whole-row duplicates removed (the order id included).

    Rows repeated under the same id collapse; an order re-entered under a new
    id stays, as it differs in its id.
    """
    return repair_orders(raw).distinct()


# ---------------------------------------------------------------- detection


def invalid_conditions() -> dict[str, tuple[str, Column]]:
    """Named checks: (checked column, predicate that flags a raw row)."""
    age = _trunc(parse_decimal("CustomerAge"))
    return {
        "invalid_email": ("Email", email_is_invalid("Email")),
        "invalid_phone": ("Phone", phone_is_invalid("Phone")),
        "invalid_quantity": ("Quantity", F.coalesce(parse_decimal("Quantity") <= 0, F.lit(False))),
        "invalid_age": ("CustomerAge", F.coalesce(~age.between(0, 120), F.lit(True))),
        "invalid_date": ("OrderDate", F.col("OrderDate").isNotNull() & parse_date_any("OrderDate").isNull()),
        "invalid_price": ("Price", F.coalesce(parse_decimal("Price") <= 0, F.lit(True))),
    }


def invalid_rows(raw: DataFrame, check: str) -> DataFrame:
    """Every raw row failing ``check``, all columns as given (a multiset)."""
    return raw.where(invalid_conditions()[check][1])


def issue_report(raw: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` sample findings per check, in order id order, with each check's total.

    One scan tags each row with the checks it fails; the per-check top-n runs as
    a window limit, which Spark applies on each partition before the shuffle,
    so no check's findings are gathered whole into one task.
    """
    conds = invalid_conditions()
    tags = F.array(
        *[F.when(pred, F.struct(F.lit(name).alias("check_name"), F.col(col).alias("value"))) for name, (col, pred) in conds.items()]
    )
    tagged = raw.select(*ORDER_COLUMNS, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t")).select(
        *ORDER_COLUMNS, "t.check_name", "t.value"
    )
    totals = tagged.groupBy("check_name").agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("OrderID").try_cast("decimal(38,0)").asc_nulls_last(), F.col("OrderID").asc()] + [
        F.col(c).asc_nulls_first() for c in ORDER_COLUMNS if c != "OrderID"
    ]
    ranked = tagged.withColumn("rank", F.row_number().over(Window.partitionBy("check_name").orderBy(*order)).cast("int"))
    top = ranked.where(F.col("rank") <= n).select("check_name", "rank", "OrderID", "value")
    # ``totals`` has one row per check name, a fixed handful.
    return top.join(F.broadcast(totals), "check_name").select("check_name", "rank", "OrderID", "value", "total")


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("OrderID").try_cast("decimal(38,0)").asc_nulls_last(), F.col("OrderID").asc()] + [
        F.col(c).asc_nulls_first() for c in raw.columns if c != "OrderID"
    ]
    return raw.orderBy(*order).limit(n)


def country_counts(raw: DataFrame) -> DataFrame:
    return value_counts(raw, F.lower("Country"), "country")


def measure_exprs() -> dict[str, Column]:
    return {c: parse_decimal(c) for c in MEASURES}


def cleaning_summary(raw: DataFrame) -> DataFrame:
    before = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("before").alias("k"), "n")
    after = clean_orders(raw).agg(F.count(F.lit(1)).alias("n")).select(F.lit("after").alias("k"), "n")
    both = before.unionByName(after)
    return both.agg(
        F.max(F.when(F.col("k") == "before", F.col("n"))).cast("bigint").alias("rows_before"),
        F.max(F.when(F.col("k") == "after", F.col("n"))).cast("bigint").alias("rows_after"),
    )


def _scorecard_side(df: DataFrame, side: str, rules: dict[str, Column]) -> DataFrame:
    """All shares of one side from a single aggregate over its distinct rows.

    Grouping by every column gives the distinct-row count directly; weighting
    each group by its size gives the per-column counts, so no second scan or
    join is needed.
    """
    groups = df.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for i, c in enumerate(ORDER_COLUMNS):
        ok = F.col(c).isNotNull() & F.coalesce(rules.get(c, F.lit(True)), F.lit(False))
        aggs += [
            F.sum(F.when(F.col(c).isNotNull(), F.col("_n")).otherwise(0)).alias(f"nn{i}"),
            F.sum(F.when(ok, F.col("_n")).otherwise(0)).alias(f"ok{i}"),
        ]
    stats = groups.agg(*aggs)
    rows = []
    for i, c in enumerate(ORDER_COLUMNS):
        rows.append(
            F.struct(
                F.lit(side).alias("side"),
                F.lit(c).alias("column_name"),
                (F.col(f"nn{i}") / F.col("_rows")).alias("completeness"),
                F.when(F.col(f"nn{i}") > 0, F.col(f"ok{i}") / F.col(f"nn{i}")).alias("validity"),
                (F.col("_distinct") / F.col("_rows")).alias("uniqueness"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def quality_scorecard(raw: DataFrame) -> DataFrame:
    """Completeness, validity and uniqueness per column, before and after cleaning."""
    q, p = parse_decimal("Quantity"), parse_decimal("Price")
    age = _trunc(parse_decimal("CustomerAge"))
    before_rules = {
        "Email": F.col("Email").contains("@"),
        "Phone": F.coalesce(F.translate("Phone", " -", "").rlike(r"^[0-9]{7,15}$"), F.lit(False)),
        "OrderDate": parse_date_exact("OrderDate").isNotNull(),
        "Quantity": F.coalesce(q > 0, F.lit(False)),
        "Price": F.coalesce(p > 0, F.lit(False)),
        "CustomerAge": F.coalesce(age.between(0, 120), F.lit(False)),
    }
    after_rules = {
        "Email": F.col("Email").contains("@"),
        "Phone": F.coalesce(F.translate("Phone", " -", "").rlike(r"^[0-9]{7,15}$"), F.lit(False)),
        "OrderDate": F.lit(True),
        "Quantity": F.col("Quantity") > 0,
        "Price": F.col("Price") > 0,
        "CustomerAge": F.col("CustomerAge").between(0, 120),
    }
    return _scorecard_side(raw, "before", before_rules).unionByName(
        _scorecard_side(clean_orders(raw), "after", after_rules)
    )


# ---------------------------------------------------------------- clean-side jobs


def impute(clean: DataFrame) -> DataFrame:
    """Fill the gaps left by cleaning.

    Price takes the exact median, age the median truncated toward zero,
    quantity the most frequent value (ties to the smaller), a date the last
    known date of an earlier order id, and contacts the placeholder ``unknown``.
    The three statistics are one small row, read once on the driver.
    """
    stats = clean.agg(
        F.percentile("Price", 0.5).alias("price"),
        F.percentile("CustomerAge", 0.5).alias("age"),
    ).first()
    mode = (
        clean.where(F.col("Quantity").isNotNull())
        .groupBy("Quantity")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Quantity").asc())
        .first()
    )
    age_fill = None if stats["age"] is None else int(stats["age"])
    filled = forward_fill(clean, ["OrderID"], "OrderDate")
    return filled.select(
        "OrderID",
        "CustomerName",
        F.coalesce("Email", F.lit("unknown")).alias("Email"),
        F.coalesce("Phone", F.lit("unknown")).alias("Phone"),
        "Country",
        "OrderDate",
        F.coalesce("Quantity", F.lit(None if mode is None else mode["Quantity"]).cast("int")).alias("Quantity"),
        F.coalesce("Price", F.lit(stats["price"]).cast("double")).alias("Price"),
        F.coalesce("CustomerAge", F.lit(age_fill).cast("int")).alias("CustomerAge"),
        "OrderStatus",
    )


def strict_contacts(raw: DataFrame) -> DataFrame:
    e, p = strict_email("Email"), strict_phone("Phone")
    return raw.select(
        "OrderID", e.alias("email"), e.isNotNull().alias("email_valid"), p.alias("phone"), p.isNotNull().alias("phone_valid")
    )


def dedup_by_content(clean: DataFrame) -> DataFrame:
    """One order per business content (all columns but the id), keeping the smallest id."""
    content = [c for c in clean.columns if c != "OrderID"]
    return clean.groupBy(*content).agg(F.min("OrderID").alias("OrderID")).select(*clean.columns)


def customer_groups(clean: DataFrame) -> DataFrame:
    """Orders sharing an email or a phone, transitively, form one customer.

    The three columns that matter are stored once, so the rounds of the
    component search don't clean the orders again; so are the labels, which are
    both counted and returned.
    """
    clean = store_table(clean.select("OrderID", "Email", "Phone").distinct(), "contacts")
    nodes = clean.select(F.col("OrderID").alias("node")).where(F.col("node").isNotNull())
    edges = clean.select(
        F.col("OrderID").alias("node"),
        F.explode(F.array(F.concat(F.lit("e:"), "Email"), F.concat(F.lit("p:"), "Phone"))).alias("key"),
    )
    comp = store_table(connected_components(nodes, edges), "customers")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("OrderID"), F.col("component").alias("customer_id"), F.col("group_size").cast("bigint")
    )


def value_by_country_month(clean: DataFrame) -> DataFrame:
    d = clean.where(F.col("OrderDate").isNotNull())
    both = F.col("Quantity").isNotNull() & F.col("Price").isNotNull()
    return d.groupBy("Country", F.trunc("OrderDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.when(both, F.col("Quantity") * F.col("Price"))).alias("value"),
        F.count_if(both).alias("priced_orders"),
    )


# ---------------------------------------------------------------- order feed


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw order CSV lines to ``(rows, rejects)``; see :func:`refinery.sources.csv_lines.parse_lines`."""
    return parse_lines(lines, ORDER_COLUMNS)


def clean_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse, repair and deduplicate order lines; write clean CSV plus reports.

    Writes ``clean/`` (headered CSV, null as an empty field), ``rejects/``
    (file and line of every rejected line) and ``profile/`` (row and null
    counts before and after). Returns the clean rows as written.
    """
    rows, rejects = parse_feed(lines)
    raw = rows.select(*ORDER_COLUMNS)
    clean = clean_orders(raw)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    write_csv(clean, f"{out_dir}/clean")
    stored = spark.read.schema(clean.schema).option("header", True).option("escape", '"').csv(f"{out_dir}/clean")
    before = null_counts(raw).withColumn("side", F.lit("before"))
    after = null_counts(stored).withColumn("side", F.lit("after"))
    counts = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("before").alias("side"), F.lit("_rows").alias("column_name"), F.col("n").alias("nulls"))
    counts = counts.unionByName(stored.agg(F.count(F.lit(1)).alias("n")).select(F.lit("after").alias("side"), F.lit("_rows").alias("column_name"), F.col("n").alias("nulls")))
    before.unionByName(after).unionByName(counts).write.mode("overwrite").parquet(f"{out_dir}/profile")
    return stored


# ---------------------------------------------------------------- table entry points


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)


def run_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders(_raw(spark, root))


def run_order_country_counts(spark: SparkSession, root: str) -> DataFrame:
    return country_counts(_raw(spark, root))


def run_invalid_order_emails(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_email")


def run_invalid_order_phones(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_phone")


def run_invalid_order_quantities(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_quantity")


def run_invalid_customer_ages(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_age")


def run_invalid_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_date")


def run_invalid_order_prices(spark: SparkSession, root: str) -> DataFrame:
    return invalid_rows(_raw(spark, root), "invalid_price")


def run_order_issue_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return issue_report(_raw(spark, root), n)


def run_order_cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_summary(_raw(spark, root))


def run_order_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality_scorecard(_raw(spark, root))


def run_order_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return preview(_raw(spark, root), n)


def run_order_schema_summary(spark: SparkSession, root: str) -> DataFrame:
    return schema_summary(read_table(spark, root, "shop_orders"))


def run_order_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return numeric_profile(_raw(spark, root), measure_exprs())


def run_order_categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    return categorical_profile(_raw(spark, root), TEXT_COLUMNS)


def run_order_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(read_table(spark, root, "shop_orders"))


def run_order_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_count(read_table(spark, root, "shop_orders"))


def run_impute_orders(spark: SparkSession, root: str) -> DataFrame:
    return impute(clean_orders(_raw(spark, root)))


def run_strict_order_contacts(spark: SparkSession, root: str) -> DataFrame:
    return strict_contacts(_raw(spark, root))


def run_duplicate_order_rows(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    raw = _raw(spark, root)
    return duplicate_rows(raw, keys or [c for c in ORDER_COLUMNS if c != "OrderID"])


def run_dedup_orders_by_content(spark: SparkSession, root: str) -> DataFrame:
    return dedup_by_content(clean_orders(_raw(spark, root)))


def run_customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return customer_groups(clean_orders(_raw(spark, root)))


def run_approx_order_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx_profile(_raw(spark, root), measure_exprs())


def status_by_month(clean: DataFrame) -> DataFrame:
    """Clean orders per status and month of the order date, with units and value.

    Orders without a readable date are left out; ``value`` sums quantity times
    price over orders that have both. A partial aggregate, so a dominant status
    costs one row per map task.
    """
    d = clean.where(F.col("OrderDate").isNotNull())
    both = F.col("Quantity").isNotNull() & F.col("Price").isNotNull()
    return d.groupBy("OrderStatus", F.trunc("OrderDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.when(both, F.col("Quantity") * F.col("Price"))).alias("value"),
    )


def run_order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return status_by_month(clean_orders(_raw(spark, root)))


def run_order_value_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return value_by_country_month(clean_orders(_raw(spark, root)))


def run_parse_order_feed(spark: SparkSession, root: str) -> DataFrame:
    return parse_feed(read_table(spark, root, "order_feed"))[0]


def run_order_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return parse_feed(read_table(spark, root, "order_feed"))[1]


def run_clean_order_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return clean_feed(spark, read_table(spark, root, "order_feed"), out_dir or work_dir(spark, "clean_order_feed"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what some of the queries above return; tests compare them.

_PLAIN = r"regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]*)?')"


def _num_sql(c: str) -> str:
    return f"CASE WHEN {_PLAIN.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


INVALID_EMAILS_SQL = "SELECT * FROM shop_orders WHERE Email IS NULL OR NOT contains(Email, '@')"

INVALID_PHONES_SQL = (
    "SELECT * FROM shop_orders WHERE Phone IS NULL "
    "OR NOT regexp_full_match(replace(replace(Phone, ' ', ''), '-', ''), '[0-9]+')"
)

INVALID_QUANTITIES_SQL = f"SELECT * FROM shop_orders WHERE {_num_sql('Quantity')} <= 0"

INVALID_PRICES_SQL = f"SELECT * FROM shop_orders WHERE coalesce({_num_sql('Price')} <= 0, true)"

INVALID_AGES_SQL = f"SELECT * FROM shop_orders WHERE coalesce(trunc({_num_sql('CustomerAge')}) NOT BETWEEN 0 AND 120, true)"

INVALID_DATES_SQL = """
SELECT * FROM shop_orders
WHERE OrderDate IS NOT NULL
  AND NOT coalesce(regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(OrderDate, '%Y-%m-%d') IS NOT NULL, false)
  AND NOT coalesce(regexp_full_match(OrderDate, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(OrderDate, '%Y/%m/%d') IS NOT NULL, false)
  AND NOT coalesce(regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(OrderDate, '%m/%d/%Y') IS NOT NULL, false)
"""

COUNTRY_COUNTS_SQL = (
    "SELECT lower(Country) AS country, count(*) AS n FROM shop_orders "
    "WHERE Country IS NOT NULL GROUP BY 1 ORDER BY n DESC, country"
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM shop_orders" for c in ORDER_COLUMNS
)

SCHEMA_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, count({c}) AS non_null FROM shop_orders"
    for i, c in enumerate(ORDER_COLUMNS)
)

DUPLICATE_COUNT_SQL = (
    "SELECT coalesce(sum(n - 1), 0) AS duplicates FROM "
    "(SELECT count(*) AS n FROM shop_orders GROUP BY ALL_COLUMNS)"
).replace("ALL_COLUMNS", ", ".join(ORDER_COLUMNS))

PREVIEW_SQL = (
    "SELECT * FROM shop_orders ORDER BY TRY_CAST(OrderID AS DECIMAL(38,0)) NULLS LAST, OrderID, "
    + ", ".join(f"{c} NULLS FIRST" for c in ORDER_COLUMNS if c != "OrderID")
    + " LIMIT 5"
)

STRICT_CONTACTS_SQL = r"""
SELECT OrderID,
       CASE WHEN regexp_full_match(lower(trim(Email)), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(trim(Email)) END AS email,
       coalesce(regexp_full_match(lower(trim(Email)), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS email_valid,
       CASE WHEN length(regexp_replace(Phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15 THEN regexp_replace(Phone, '[^0-9]', '', 'g') END AS phone,
       coalesce(length(regexp_replace(Phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15, false) AS phone_valid
FROM shop_orders
"""

# Unicode-aware trim of leading and trailing white space, no-break spaces included.
_STRIP_SQL = r"regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _title_sql(c: str) -> str:
    """Each run of letters with its first letter upper-cased and the rest lower-cased."""
    runs = rf"regexp_extract_all({c}, '(\pL+|\PL+)')"
    return (
        f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform({runs}, "
        r"lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END"
    )


def _strict_num_sql(c: str) -> str:
    s = _STRIP_SQL.format(c=c)
    return rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST({s} AS DOUBLE) END"


_COUNTRY = _title_sql(_STRIP_SQL.format(c="Country"))
_PHONE = "replace(replace(Phone, ' ', ''), '-', '')"

CLEAN_ORDERS_SQL = f"""
SELECT DISTINCT
  TRY_CAST(OrderID AS BIGINT) AS OrderID,
  {_STRIP_SQL.format(c=_title_sql('CustomerName'))} AS CustomerName,
  lower({_STRIP_SQL.format(c='Email')}) AS Email,
  CASE WHEN regexp_full_match({_PHONE}, '[0-9]{{7,15}}') THEN {_PHONE} END AS Phone,
  CASE {_COUNTRY} {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_ALIASES.items())} ELSE {_COUNTRY} END AS Country,
  CASE WHEN regexp_full_match(OrderDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) END AS OrderDate,
  CASE WHEN {_strict_num_sql('Quantity')} > 0 THEN TRY_CAST(trunc({_strict_num_sql('Quantity')}) AS INTEGER) END AS Quantity,
  CASE WHEN {_strict_num_sql('Price')} > 0 THEN {_strict_num_sql('Price')} END AS Price,
  CASE WHEN trunc({_strict_num_sql('CustomerAge')}) BETWEEN 0 AND 120 THEN CAST(trunc({_strict_num_sql('CustomerAge')}) AS INTEGER) END AS CustomerAge,
  OrderStatus
FROM shop_orders
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT OrderStatus, CAST(date_trunc('month', OrderDate) AS DATE) AS month, count(*) AS orders,
       sum(Quantity) AS units, sum(CASE WHEN Quantity IS NOT NULL AND Price IS NOT NULL THEN Quantity * Price END) AS value
FROM ({CLEAN_ORDERS_SQL}) WHERE OrderDate IS NOT NULL GROUP BY 1, 2
"""

ORDER_VALUE_BY_COUNTRY_MONTH_SQL = f"""
SELECT Country, CAST(date_trunc('month', OrderDate) AS DATE) AS month, count(*) AS orders, sum(Quantity) AS units,
       sum(CASE WHEN Quantity IS NOT NULL AND Price IS NOT NULL THEN Quantity * Price END) AS value,
       count(*) FILTER (WHERE Quantity IS NOT NULL AND Price IS NOT NULL) AS priced_orders
FROM ({CLEAN_ORDERS_SQL}) WHERE OrderDate IS NOT NULL GROUP BY 1, 2
"""

ORDER_CLEANING_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM shop_orders) AS rows_before, (SELECT count(*) FROM ({CLEAN_ORDERS_SQL})) AS rows_after
"""

_CONTENT = ", ".join(c for c in ORDER_COLUMNS if c != "OrderID")

DEDUP_BY_CONTENT_SQL = f"""
SELECT min(OrderID) AS OrderID, {_CONTENT} FROM ({CLEAN_ORDERS_SQL}) GROUP BY {_CONTENT}
"""

DUPLICATE_ORDER_ROWS_SQL = f"""
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {_CONTENT}) AS group_size FROM shop_orders) WHERE group_size > 1
"""
