"""Shop sales reports over counted sales lines.

Inputs are the lines of ``tessera.sources.inputs.sales_lines`` (distinct, with an
amount, category and location trimmed and lower-cased) unless a function says
otherwise. Aggregates are plain ``groupBy().agg()`` so Spark runs a map-side
partial aggregate before the shuffle; a hot customer or location therefore
ships one partial row per map task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import age_group, money_text, norm_lower, season

AMOUNT = "total_amount"

# Catalogue categories and the column name each gets in the revenue matrix.
PIVOT_CATEGORIES = [
    ("electronics", "electronics"), ("clothing", "clothing"), ("home & garden", "home_garden"),
    ("books", "books"), ("sports", "sports"), ("beauty", "beauty"), ("toys", "toys"),
    ("grocery", "grocery"),
]

# Sales tax rate by customer state (lower-case); any other state pays the default.
STATE_TAX_RATES = {"new york": "0.08", "california": "0.0725", "texas": "0.0625", "florida": "0.06"}
DEFAULT_TAX_RATE = "0.05"


def _stats(value: str = AMOUNT):
    return [F.count(F.lit(1)).alias("txn_count"),
            F.sum(value).alias("total_amount"),
            F.round(F.avg(value), 2).alias("avg_amount"),
            F.min(value).alias("min_amount"),
            F.max(value).alias("max_amount")]


def in_period(lines: DataFrame, start=None, end=None, ts: str = "transaction_ts") -> DataFrame:
    """Keep rows with start <= ts < end; a missing bound is open."""
    if start is not None:
        lines = lines.where(F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        lines = lines.where(F.col(ts) < F.lit(end).cast("timestamp"))
    return lines


def global_stats(lines: DataFrame) -> DataFrame:
    """Count, total, mean (2 places), min and max amount over all lines."""
    return lines.agg(*_stats())


def category_stats(lines: DataFrame, start=None, end=None, key: str = "category") -> DataFrame:
    """The five statistics per category, largest total first."""
    return (in_period(lines, start, end).groupBy(key).agg(*_stats())
            .orderBy(F.desc("total_amount"), F.asc_nulls_first(key)))


def customer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.sum(AMOUNT).alias("total_spent"),
                                            F.count(F.lit(1)).alias("txn_count"))


def customer_tiers(lines: DataFrame) -> DataFrame:
    t = F.col("total_spent")
    tier = (F.when(t > 1000, "Premium").when(t > 500, "Gold").when(t > 200, "Silver")
            .otherwise("Bronze"))
    return customer_totals(lines).withColumn("tier", tier)


def customer_value_segments(lines: DataFrame) -> DataFrame:
    t = F.col("total_spent")
    segment = F.when(t >= 5000, "High Value").when(t >= 2000, "Medium Value").otherwise("Low Value")
    return (customer_totals(lines).withColumn("segment", segment)
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("total_spent").alias("segment_revenue"))
            .withColumn("avg_customer_spent",
                        F.col("segment_revenue").cast("double") / F.col("customer_count")))


def pivot_revenue(lines: DataFrame, categories=PIVOT_CATEGORIES) -> DataFrame:
    """Location × category revenue matrix; one conditional sum per listed category."""
    cells = [F.sum(F.when(F.col("category") == value, F.col(AMOUNT))).alias(name)
             for value, name in categories]
    return lines.groupBy("customer_location").agg(*cells)


def region_category_revenue(lines: DataFrame) -> DataFrame:
    """Per (location, category) plus subtotals per location and per category."""
    levels = F.when(F.col("gid") == 0, "location_category").when(F.col("gid") == 1, "location") \
        .otherwise("category")
    return (lines.groupingSets([["customer_location", "category"], ["customer_location"], ["category"]],
                               "customer_location", "category")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(AMOUNT).alias("revenue"),
                 F.avg(AMOUNT).cast("double").alias("avg_amount"), F.max(AMOUNT).alias("max_amount"),
                 F.sum("quantity").alias("units"), F.grouping_id().alias("gid"))
            .withColumn("level", levels))


def seasonal_stats(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("season", season("transaction_ts")).groupBy("season")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(AMOUNT).alias("revenue"),
                 F.avg(AMOUNT).cast("double").alias("avg_amount"),
                 F.avg("discount").alias("avg_discount")))


def location_payment_stats(purchase_rows: DataFrame) -> DataFrame:
    """Sales, mean age and distinct customers per location and payment method (all lines)."""
    return (purchase_rows.withColumn("customer_location", norm_lower("customer_location"))
            .groupBy("customer_location", "payment_method")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.avg("customer_age").alias("avg_age"),
                 F.countDistinct("customer_id").alias("unique_customers")))


def cross_location_category(lines: DataFrame) -> DataFrame:
    """Every customer summary paired with every product summary, summed per location and category.

    Pairing first and summing after would build customers × products rows. The
    sums factor instead: a location's spending is repeated once per product
    summary of the category, and a category's revenue once per customer summary
    of the location. Each side is therefore reduced to one row per location or
    per category before the two small results are paired.
    """
    customers = (lines.groupBy("customer_id", "customer_location", "customer_age")
                 .agg(F.sum(AMOUNT).alias("total_spent"))
                 .groupBy("customer_location")
                 .agg(F.sum("total_spent").alias("loc_total"), F.count(F.lit(1)).alias("loc_n")))
    products = (lines.groupBy("product_id", "product_name", "category")
                .agg(F.sum(AMOUNT).alias("total_revenue"))
                .groupBy("category")
                .agg(F.sum("total_revenue").alias("cat_total"), F.count(F.lit(1)).alias("cat_n")))
    return (customers.crossJoin(products)
            .select("customer_location", "category",
                    (F.col("loc_total") * F.col("cat_n")).alias("location_spending"),
                    (F.col("cat_total") * F.col("loc_n")).alias("category_revenue")))


def premium_customers(lines: DataFrame, min_amount=1000, min_lines: int = 5) -> DataFrame:
    """Customers with a line above ``min_amount`` and more than ``min_lines`` lines."""
    return (lines.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.max(AMOUNT).alias("max_amount"))
            .where((F.col("max_amount") > min_amount) & (F.col("txn_count") > min_lines)))


def join_big_spenders(lines: DataFrame, min_total=500) -> DataFrame:
    """Lines of customers whose total exceeds ``min_total`` (a left-semi join on an aggregate)."""
    spenders = (lines.groupBy("customer_id").agg(F.sum(AMOUNT).alias("total"))
                .where(F.col("total") > min_total).select("customer_id"))
    return lines.join(spenders, "customer_id", "left_semi")


def join_category_buyers(purchase_rows: DataFrame, category: str = "electronics") -> DataFrame:
    """Every distinct line of customers who bought anything in ``category``."""
    buyers = (purchase_rows.where(norm_lower("category") == category.strip().lower())
              .select("customer_id").distinct())
    return purchase_rows.join(buyers, "customer_id", "left_semi")


def union_cohorts(purchase_rows: DataFrame, young_below: int = 30, old_above: int = 40) -> DataFrame:
    young = purchase_rows.where(F.col("customer_age") < young_below).withColumn("cohort", F.lit("under_30"))
    old = purchase_rows.where(F.col("customer_age") > old_above).withColumn("cohort", F.lit("over_40"))
    return young.unionByName(old)


def purchase_windows(lines: DataFrame) -> DataFrame:
    """Per-customer rank by amount, running total by time, customer total and previous amount.

    ``lines`` have a customer and an amount. A customer's lines are dealt by day and by range of amounts (an eighth
    of a power of two), and one row per day or range carries totals, last amounts and counts over to the next. A
    customer with most of the lines is thus spread over as many tasks.
    """
    key, value = "customer_id", F.col(AMOUNT).cast("double")
    rows = (lines.withColumn("_day", F.to_date("transaction_ts"))
            .withColumn("_range", F.floor(8 * F.signum(value) * F.log2(1 + F.abs(value)))))
    customer = Window.partitionBy(key)
    earlier = customer.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    above = customer.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "_day").agg(F.sum(AMOUNT).alias("_sum"), F.max_by(AMOUNT, F.struct("transaction_ts", "transaction_id")).alias("_last"))
            .select(key, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
                    F.lag("_last").over(customer.orderBy("_day")).alias("_carried"), F.sum("_sum").over(customer).alias("customer_total")))
    ranges = (rows.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_range", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above")))
    in_day = Window.partitionBy(key, "_day").orderBy("transaction_ts", "transaction_id")
    in_range = Window.partitionBy(key, "_range").orderBy(F.desc(AMOUNT), F.asc("transaction_id"))
    return (rows.join(days, [key, "_day"])
            .withColumn("running_total", F.col("_before") + F.sum(AMOUNT).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("previous_amount", F.coalesce(F.lag(AMOUNT).over(in_day), "_carried"))
            .join(ranges, [key, "_range"]).withColumn("amount_rank", F.col("_above") + F.row_number().over(in_range))
            .drop("_day", "_range", "_before", "_carried", "_above"))


def top_n_per_group(lines: DataFrame, key: str = "customer_location", n: int = 3) -> DataFrame:
    """The ``n`` largest lines per group; Spark applies the limit per map task first."""
    w = Window.partitionBy(key).orderBy(F.desc(AMOUNT), F.asc("transaction_id"))
    return lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_customers(lines: DataFrame, min_count: int = 6, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders among customers with at least ``min_count`` lines."""
    ranked = (customer_totals(lines).where(F.col("txn_count") >= min_count)
              .withColumn("avg_spent", F.col("total_spent").cast("double") / F.col("txn_count"))
              .orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(k))
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_spent"), F.asc("customer_id"))))


def sales_tax(lines: DataFrame) -> DataFrame:
    rate = F.lit(DEFAULT_TAX_RATE).cast("decimal(6,4)")
    for state, value in reversed(list(STATE_TAX_RATES.items())):
        rate = F.when(F.col("customer_location") == state, F.lit(value).cast("decimal(6,4)")).otherwise(rate)
    tax = F.round(F.col(AMOUNT) * F.col("tax_rate"), 2).cast("decimal(15,2)")
    return (lines.withColumn("tax_rate", rate).withColumn("tax", tax)
            .withColumn("total_with_tax", (F.col(AMOUNT) + F.col("tax")).cast("decimal(16,2)")))


def _method() -> "F.Column":
    return norm_lower("payment_method")


def payment_discount(lines: DataFrame) -> DataFrame:
    """2% off for credit card, 1% for PayPal."""
    rate = (F.when(_method() == "credit card", F.lit("0.02")).when(_method() == "paypal", F.lit("0.01"))
            .otherwise(F.lit("0")).cast("decimal(4,3)"))
    discount = F.round(F.col(AMOUNT) * F.col("rate"), 2).cast("decimal(15,2)")
    return (lines.withColumn("rate", rate).withColumn("discount", discount)
            .withColumn("net_amount", (F.col(AMOUNT) - F.col("discount")).cast("decimal(16,2)")))


def discount_rate(lines: DataFrame, cap: str = "0.05") -> DataFrame:
    """Method rate plus 1% for more than two items, capped at ``cap``."""
    base = (F.when(_method() == "credit card", F.lit("0.02")).when(_method() == "paypal", F.lit("0.015"))
            .otherwise(F.lit("0")).cast("decimal(4,3)"))
    bonus = F.when(F.col("quantity") > 2, F.lit("0.01")).otherwise(F.lit("0")).cast("decimal(4,3)")
    rate = F.least(base + bonus, F.lit(cap).cast("decimal(4,3)")).cast("decimal(4,3)")
    return (lines.withColumn("rate", rate)
            .withColumn("discount", F.round(F.col(AMOUNT) * F.col("rate"), 2).cast("decimal(15,2)")))


def location_report(lines: DataFrame) -> DataFrame:
    """Age group of the truncated mean age, count, and dollar-formatted total and mean."""
    return (lines.groupBy("customer_location")
            .agg(F.avg("customer_age").cast("int").alias("avg_age"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.sum(AMOUNT).alias("total"), F.avg(AMOUNT).alias("mean"))
            .withColumn("age_group", age_group("avg_age"))
            .withColumn("total_text", money_text("total"))
            .withColumn("avg_text", money_text("mean")))


def profile_columns(rows: DataFrame, columns=("quantity", "unit_price", "discount", "total_amount",
                                              "customer_age")) -> DataFrame:
    """Nulls, count, mean, sample stddev, min and max of numeric columns in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count(c).alias(f"{c}__n"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"{c}__nulls").alias("null_count"),
                                 F.col(f"{c}__n").alias("non_null_count"),
                                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
                        for c in columns])
    return one.select(F.inline(entries))


def skew_profile(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key and a skew verdict (largest key over mean key above 2)."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (counts.agg(F.count(F.lit(1)).alias("key_count"), F.min("n").alias("min_rows"),
                       F.max("n").alias("max_rows"), F.avg("n").alias("mean_rows"),
                       F.min_by(F.col(key), F.struct(-F.col("n"), F.col(key))).alias("max_key"))
            .withColumn("skewed", F.col("max_rows") / F.col("mean_rows") > 2))


def extreme_rows(lines: DataFrame, columns=("transaction_id", "customer_id", "product_id", AMOUNT,
                                            "transaction_ts")) -> DataFrame:
    """The whole line with the largest and the smallest amount, ties to the smaller id."""
    row = F.struct(*[F.col(c) for c in columns])
    one = lines.agg(F.min_by(row, F.struct(-F.col(AMOUNT), F.col("transaction_id"))).alias("hi"),
                    F.min_by(row, F.struct(F.col(AMOUNT), F.col("transaction_id"))).alias("lo"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("max").alias("kind"), *[F.col(f"hi.{c}").alias(c) for c in columns]),
        F.struct(F.lit("min").alias("kind"), *[F.col(f"lo.{c}").alias(c) for c in columns]))))


def distinct_counts(purchase_rows: DataFrame) -> DataFrame:
    return purchase_rows.agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct(norm_lower("category")).alias("categories"),
        F.countDistinct(norm_lower("customer_location")).alias("locations"))


def order_details(purchase_rows: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Star join of sales lines to their customer and product (inner joins).

    Sizes decide the join strategy at run time: with adaptive execution a side
    measured below the broadcast threshold is broadcast, anything larger is
    sort-merge joined, and a hot customer's partition is split.
    """
    users = accounts.select(F.col("account_id").alias("customer_id"),
                            F.concat_ws(" ", "first_name", "last_name").alias("user_name"))
    items = products.select("product_id", F.col("name").alias("product_name_catalog"), "brand",
                            F.col("category").alias("product_category"))
    return (purchase_rows.join(users, "customer_id").join(items, "product_id")
            .select("transaction_id", "order_id", "customer_id", "user_name", "product_id",
                    F.col("product_name_catalog").alias("product_name"), "brand",
                    F.col("product_category").alias("category"), "quantity",
                    F.col("unit_price").alias("price"),
                    (F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
                    "transaction_ts", "status"))


def order_revenue_by_user(details: DataFrame) -> DataFrame:
    return (details.groupBy("customer_id")
            .agg(F.first("user_name").alias("user_name"), F.sum("line_revenue").alias("revenue"),
                 F.countDistinct("order_id").alias("order_count"))
            .orderBy(F.desc_nulls_last("revenue"), "customer_id"))


def popular_products(details: DataFrame) -> DataFrame:
    return (details.groupBy("product_id")
            .agg(F.first("product_name").alias("product_name"), F.sum("quantity").alias("units"),
                 F.countDistinct("order_id").alias("order_count"))
            .orderBy(F.desc_nulls_last("units"), "product_id"))


def monthly_revenue(details: DataFrame) -> DataFrame:
    return (details.withColumn("month", F.date_format("transaction_ts", "yyyy-MM")).groupBy("month")
            .agg(F.sum("line_revenue").alias("revenue"), F.countDistinct("order_id").alias("order_count"))
            .orderBy("month"))


def word_count(df: DataFrame, text: str = "description") -> DataFrame:
    """Occurrences of each whitespace-separated word (Unicode whitespace, case kept)."""
    words = F.explode(F.split(F.col(text), r"(?U)\s+"))
    return (df.where(F.col(text).isNotNull()).select(words.alias("word"))
            .where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


#: Sales region of each known customer location, and product group of each known category.
REGIONS = {"new york": "East", "california": "West", "texas": "South", "florida": "South"}
CATEGORY_GROUPS = {"electronics": "Tech", "clothing": "Fashion", "home": "Lifestyle", "home & garden": "Lifestyle",
                   "books": "Education"}


def join_lookup(lines: DataFrame, regions: dict[str, str] = REGIONS, groups: dict[str, str] = CATEGORY_GROUPS) -> DataFrame:
    """Every line with its region (Unknown when not listed) and category group (null when not listed)."""
    def looked_up(column: str, table: dict[str, str]):
        return F.coalesce(*[F.when(F.col(column) == k, v) for k, v in table.items()])

    return (lines.withColumn("region", F.coalesce(looked_up("customer_location", regions), F.lit("Unknown")))
            .withColumn("category_group", looked_up("category", groups)))


def daily_country_revenue(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue and distinct orders per UTC day and country of the customer's account, newest day first."""
    country = accounts.select(F.col("account_id").alias("customer_id"), "country")
    return (lines.join(country, "customer_id").groupBy(F.to_date("transaction_ts").alias("order_date"), "country")
            .agg(F.sum("total_amount").alias("daily_revenue"), F.countDistinct("order_id").alias("order_count"))
            .orderBy(F.desc("order_date"), F.desc("daily_revenue")))


def join_customer_spend(lines: DataFrame) -> DataFrame:
    """Each customer's total spend beside every location they bought from."""
    here = lines.groupBy("customer_id", norm_lower("customer_location").alias("customer_location")).agg(F.sum("total_amount").alias("_here"))
    return here.withColumn("total_spent", F.sum("_here").over(Window.partitionBy("customer_id"))).drop("_here")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers and revenue of every starting month's cohort in each month it bought again.

    Takes distinct purchase lines of every status. Lines shrink to one row per customer and month
    before anything else, so the window over a customer holds months, not purchases.
    """
    months = (lines.groupBy("customer_id", F.trunc("transaction_ts", "month").alias("month"))
              .agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("revenue")))
    started = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = (started.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))
