"""Jobs on the property sales register: cleaning steps, the cleaning job, and sales reports.

Each job takes ``(spark, tables_dir)``, reads the register with its declared
schema and returns a DataFrame.  The cleaning jobs write the cleaned table to
shared storage and return the stored table.  Beside each job is the same result
as DuckDB SQL, which the tests compare with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.expressions import address_city, normalized_address, part_from_right, percent, yes_no_flag
from panelprep.operators import cleaning
from panelprep.operators.groups import exact_median, null_safe_join, previous_within_groups, seconds_of
from panelprep.sources import tables
from panelprep.sources.feeds import read_property_sales

SPEC = cleaning.CleaningSpec()
DUPLICATE_KEYS = list(SPEC.duplicate_keys)


def standardize_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale date truncated to midnight (still a timestamp) and the day as a date."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "sale_date")
    return cleaning.standardize_date(df, "sale_date", "sale_date_converted")


STANDARDIZE_SALE_DATE_SQL = """SELECT unique_id, CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date,
       CAST(sale_date AS DATE) AS sale_date_converted
FROM property_sales"""


def address_fill_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit pairs: each sale missing its address with every other sale of the same parcel."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "parcel_id", "property_address")
    return cleaning.fill_candidates(df, "property_address", "parcel_id", "unique_id", "proposed_address")


ADDRESS_FILL_CANDIDATES_SQL = """SELECT a.parcel_id, a.unique_id AS a_unique_id, b.unique_id AS b_unique_id,
       b.property_address AS b_property_address,
       coalesce(a.property_address, b.property_address) AS proposed_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""


def fill_property_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing property addresses filled from the lowest-id sale of the same parcel with one."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "parcel_id", "property_address")
    return cleaning.fill_from_siblings(df, "property_address", "parcel_id", "unique_id")


# Per parcel, the address of its lowest-id sale that has one.
ADDRESS_DONORS_SQL = """donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_sales WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
)"""

FILL_PROPERTY_ADDRESS_SQL = f"""WITH {ADDRESS_DONORS_SQL}
SELECT s.unique_id, s.parcel_id, coalesce(s.property_address, d.donor) AS property_address
FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id"""


def split_property_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property address split at its first comma into street and city."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "property_address")
    return cleaning.split_at_first(df, "property_address", SPEC.address_into)


# Street and city parts of an address column, cut at the first comma (DuckDB substring is 1-based).
def _property_split_sql(col: str) -> str:
    return (f"CASE WHEN strpos({col}, ',') > 0 THEN substring({col}, 1, strpos({col}, ',') - 1) END "
            f"AS property_split_address, "
            f"substring({col}, strpos({col}, ',') + 1, length(rtrim({col}))) AS property_split_city")


SPLIT_PROPERTY_ADDRESS_SQL = f"""SELECT unique_id, property_address, {_property_split_sql('property_address')}
FROM property_sales"""


def split_owner_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner address split into street, city and state from the right, periods acting as commas."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "owner_address")
    return cleaning.split_from_right(df, "owner_address", SPEC.owner_into)


def _owner_split_sql(col: str) -> str:
    parts = f"string_split(replace({col}, ',', '.'), '.')"
    def part(n: int) -> str:
        return (f"CASE WHEN len({parts}) <= 4 AND len({parts}) >= {n} "
                f"THEN nullif({parts}[len({parts}) - {n - 1}], '') END")
    return (f"{part(3)} AS owner_split_address, {part(2)} AS owner_split_city, "
            f"{part(1)} AS owner_split_state")


SPLIT_OWNER_ADDRESS_SQL = f"""SELECT unique_id, owner_address, {_owner_split_sql('owner_address')}
FROM property_sales"""


def sold_as_vacant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct sold-as-vacant value, rarest first, before recoding."""
    return cleaning.value_counts(read_property_sales(spark, tables_dir), "sold_as_vacant")


SOLD_AS_VACANT_COUNTS_SQL = """SELECT sold_as_vacant AS value, count(sold_as_vacant) AS n
FROM property_sales GROUP BY sold_as_vacant ORDER BY n, value NULLS FIRST"""


def recode_sold_as_vacant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-as-vacant recoded from exactly Y and N to Yes and No."""
    df = read_property_sales(spark, tables_dir).select("unique_id", "sold_as_vacant")
    return cleaning.recode_values(df, "sold_as_vacant", dict(SPEC.flag_mapping))


RECODE_SOLD_AS_VACANT_SQL = """SELECT unique_id,
       CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant
FROM property_sales"""


def find_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales repeating an earlier-recorded sale on parcel, address, price, date and deed, with position."""
    df = read_property_sales(spark, tables_dir).select("unique_id", *DUPLICATE_KEYS)
    dups = cleaning.find_duplicates(df, DUPLICATE_KEYS, "unique_id")
    return dups.select("unique_id", *DUPLICATE_KEYS, "row_num").orderBy(
        F.asc_nulls_first("property_address"), "unique_id")


FIND_DUPLICATE_SALES_SQL = """SELECT * FROM (
  SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference,
         row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                            ORDER BY unique_id) AS row_num
  FROM property_sales)
WHERE row_num > 1 ORDER BY property_address NULLS FIRST, unique_id"""


def remove_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sale per duplicate group, the lowest row id."""
    df = read_property_sales(spark, tables_dir).select("unique_id", *DUPLICATE_KEYS)
    return cleaning.remove_duplicates(df, DUPLICATE_KEYS, "unique_id")


REMOVE_DUPLICATE_SALES_SQL = """SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference
FROM property_sales
QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                           ORDER BY unique_id) = 1"""


def sales_by_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales ordered by parcel, then row id."""
    df = read_property_sales(spark, tables_dir)
    return df.select("unique_id", "parcel_id", "property_address", "sale_date", "sale_price").orderBy(
        F.asc_nulls_first("parcel_id"), "unique_id")


SALES_BY_PARCEL_SQL = """SELECT unique_id, parcel_id, property_address, sale_date, sale_price
FROM property_sales ORDER BY parcel_id NULLS FIRST, unique_id"""


def cleaned_sales(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    """The cleaned register as a plan, not yet written."""
    return cleaning.clean_records(read_property_sales(spark, tables_dir), SPEC, dedupe=dedupe)


def clean_sales_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the whole cleaning job and write the cleaned sales table, replacing an earlier one."""
    out_path = out_path or tables.output_path(spark, "tables", f"clean_sales_{tables.source_tag(tables_dir)}")
    return tables.write_and_read(spark, cleaned_sales(spark, tables_dir), out_path)


def clean_sales_records_deduped(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The cleaning job with duplicate sales removed before the split and drop steps."""
    out_path = out_path or tables.output_path(spark, "tables", f"clean_sales_deduped_{tables.source_tag(tables_dir)}")
    return tables.write_and_read(spark, cleaned_sales(spark, tables_dir, dedupe=True), out_path)


_CLEAN_COLUMNS = """s.unique_id, s.parcel_id, s.land_use, s.sale_price, s.legal_reference,
       CASE WHEN s.sold_as_vacant = 'Y' THEN 'Yes' WHEN s.sold_as_vacant = 'N' THEN 'No'
            ELSE s.sold_as_vacant END AS sold_as_vacant,
       s.owner_name, s.acreage, s.land_value, s.building_value, s.total_value, s.year_built,
       s.bedrooms, s.full_bath, s.half_bath, s.sale_day AS sale_date_converted"""

# The register with the sale day and the filled property address, the base of the cleaning SQL.
FILLED_SALES_SQL = f"""WITH {ADDRESS_DONORS_SQL},
filled AS (
  SELECT p.* EXCLUDE (property_address), CAST(p.sale_date AS DATE) AS sale_day,
         coalesce(p.property_address, d.donor) AS filled_address
  FROM property_sales p LEFT JOIN donors d ON p.parcel_id = d.parcel_id
)"""

CLEAN_SALES_RECORDS_SQL = f"""{FILLED_SALES_SQL}
SELECT {_CLEAN_COLUMNS}, {_property_split_sql('s.filled_address')}, {_owner_split_sql('s.owner_address')}
FROM filled s"""

CLEAN_SALES_RECORDS_DEDUPED_SQL = f"""{FILLED_SALES_SQL},
kept AS (
  SELECT * FROM filled
  QUALIFY row_number() OVER (PARTITION BY parcel_id, filled_address, sale_price, sale_day, legal_reference
                             ORDER BY unique_id) = 1
)
SELECT {_CLEAN_COLUMNS}, {_property_split_sql('s.filled_address')}, {_owner_split_sql('s.owner_address')}
FROM kept s"""


def normalized_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated sales when addresses differ only in case or spacing and dates only in time of day."""
    df = read_property_sales(spark, tables_dir).select(
        "unique_id", "parcel_id", "sale_price", "legal_reference",
        normalized_address("property_address").alias("normalized_address"),
        F.to_date("sale_date").alias("_day"))
    keys = ["parcel_id", "normalized_address", "sale_price", "_day", "legal_reference"]
    groups = (df.groupBy(*keys).agg(F.min("unique_id").alias("kept_unique_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    joined = null_safe_join(df, groups, keys)
    return (joined.where(F.col("unique_id") != F.col("kept_unique_id"))
            .select("unique_id", "parcel_id", "normalized_address", "kept_unique_id"))


NORMALIZED_DUPLICATE_SALES_SQL = """WITH n AS (
  SELECT unique_id, parcel_id, sale_price, legal_reference, CAST(sale_date AS DATE) AS day,
         trim(regexp_replace(regexp_replace(upper(property_address), ' +,', ',', 'g'), '\\s+', ' ', 'g'))
           AS normalized_address
  FROM property_sales
), k AS (
  SELECT *, min(unique_id) OVER (PARTITION BY parcel_id, normalized_address, sale_price, day, legal_reference)
           AS kept_unique_id
  FROM n
)
SELECT unique_id, parcel_id, normalized_address, kept_unique_id FROM k WHERE unique_id <> kept_unique_id"""


def shared_legal_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deeds recorded on sales of more than one parcel."""
    df = read_property_sales(spark, tables_dir).groupBy("legal_reference").agg(
        F.count_distinct("parcel_id").alias("parcels"), F.count(F.lit(1)).alias("sales"))
    return df.where(F.col("parcels") >= 2)


SHARED_LEGAL_REFERENCES_SQL = """SELECT legal_reference, count(DISTINCT parcel_id) AS parcels, count(*) AS sales
FROM property_sales GROUP BY legal_reference HAVING count(DISTINCT parcel_id) >= 2"""


def repeat_sale_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale paired with the previous sale of its parcel: price change and days between."""
    df = (read_property_sales(spark, tables_dir)
          .where(F.col("sale_price").isNotNull())
          .select("unique_id", "parcel_id", "sale_date", "sale_price"))
    paired = previous_within_groups(
        df, ["parcel_id"], ["sale_date", "unique_id"], seconds_of("sale_date"),
        carry=["unique_id", "sale_price", "sale_date"])
    return (paired.where(F.col("prev_unique_id").isNotNull())
            .select(
                "unique_id", "parcel_id", "prev_unique_id",
                F.col("prev_sale_price").alias("prev_price"), "sale_price",
                F.datediff(F.to_date("sale_date"), F.to_date("prev_sale_date")).cast("int").alias("days_between"),
                percent(F.col("sale_price") - F.col("prev_sale_price"), "prev_sale_price").alias("change_pct")))


REPEAT_SALE_PAIRS_SQL = """WITH p AS (
  SELECT unique_id, parcel_id, sale_price, sale_date,
         lag(unique_id) OVER w AS prev_unique_id, lag(sale_price) OVER w AS prev_price,
         lag(sale_date) OVER w AS prev_date
  FROM property_sales WHERE sale_price IS NOT NULL
  WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)
)
SELECT unique_id, parcel_id, prev_unique_id, prev_price, sale_price,
       CAST(CAST(sale_date AS DATE) - CAST(prev_date AS DATE) AS INTEGER) AS days_between,
       CAST(sale_price - prev_price AS DOUBLE) / NULLIF(prev_price, 0) * 100 AS change_pct
FROM p WHERE prev_unique_id IS NOT NULL"""


def latest_sale_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent sale of each parcel (highest row id on ties) and the parcel's number of sales."""
    df = read_property_sales(spark, tables_dir)
    latest = F.max_by(F.struct("unique_id", "sale_date", "sale_price"), F.struct("sale_date", "unique_id"))
    out = df.groupBy("parcel_id").agg(F.count(F.lit(1)).alias("sales"), latest.alias("_l"))
    return out.select("parcel_id", "sales", "_l.unique_id", "_l.sale_date", "_l.sale_price")


LATEST_SALE_PER_PARCEL_SQL = """SELECT parcel_id, count(*) OVER (PARTITION BY parcel_id) AS sales,
       unique_id, sale_date, sale_price
FROM property_sales
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date DESC, unique_id DESC) = 1"""


# City of a property address in DuckDB: text after the last comma, trimmed and upper-cased.
def _city_sql(col: str) -> str:
    return (f"CASE WHEN strpos({col}, ',') > 0 AND upper(trim(split_part({col}, ',', -1))) <> '' "
            f"THEN upper(trim(split_part({col}, ',', -1))) END")


def city_year_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, exact median price and total value per property city and year."""
    df = (read_property_sales(spark, tables_dir)
          .select(address_city("property_address").alias("city"),
                  F.year("sale_date").alias("year"), "sale_price")
          .where(F.col("city").isNotNull() & F.col("sale_price").isNotNull()))
    agg = df.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"))
    med = exact_median(df, ["city", "year"], "sale_price", "median_price")
    return agg.join(med, ["city", "year"]).select("city", "year", "sales", "total_price", "median_price")


CITY_YEAR_PRICE_SUMMARY_SQL = f"""WITH s AS (
  SELECT {_city_sql('property_address')} AS city, CAST(year(sale_date) AS INTEGER) AS year, sale_price
  FROM property_sales
)
SELECT city, year, count(*) AS sales, CAST(sum(sale_price) AS BIGINT) AS total_price,
       CAST(median(sale_price) AS DOUBLE) AS median_price
FROM s WHERE city IS NOT NULL AND sale_price IS NOT NULL GROUP BY city, year"""


def vacant_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sales sold as vacant per property city, reading the flag's spellings as yes or no."""
    df = (read_property_sales(spark, tables_dir)
          .select(address_city("property_address").alias("city"), yes_no_flag("sold_as_vacant").alias("_v"))
          .where(F.col("city").isNotNull()))
    out = df.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("_v")).cast("long").alias("vacant_sales"),
        F.count("_v").alias("known_sales"))
    return out.withColumn("vacant_share", F.try_divide(F.col("vacant_sales").cast("double"), F.col("known_sales")))


VACANT_SHARE_BY_CITY_SQL = f"""WITH s AS (
  SELECT {_city_sql('property_address')} AS city,
         CASE WHEN upper(trim(sold_as_vacant)) IN ('Y', 'YES') THEN true
              WHEN upper(trim(sold_as_vacant)) IN ('N', 'NO') THEN false END AS v
  FROM property_sales
)
SELECT city, count(*) AS sales, count(*) FILTER (WHERE v) AS vacant_sales, count(v) AS known_sales,
       CAST(count(*) FILTER (WHERE v) AS DOUBLE) / NULLIF(count(v), 0) AS vacant_share
FROM s WHERE city IS NOT NULL GROUP BY city"""


def owner_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per owner state, the last part of the owner address."""
    state = F.nullif(F.trim(part_from_right("owner_address", 1)), F.lit(""))
    return (read_property_sales(spark, tables_dir).select(state.alias("state"))
            .groupBy("state").agg(F.count(F.lit(1)).alias("sales")))


OWNER_STATE_COUNTS_SQL = f"""WITH s AS (SELECT {_owner_split_sql('owner_address')} FROM property_sales)
SELECT nullif(trim(owner_split_state), '') AS state, count(*) AS sales FROM s GROUP BY 1"""


def assessment_ratio_by_land_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median ratio of sale price to assessed total value per land-use class."""
    df = (read_property_sales(spark, tables_dir)
          .where((F.col("sale_price") > 0) & (F.col("total_value") > 0))
          .select("land_use", (F.col("sale_price").cast("double") / F.col("total_value")).alias("_ratio")))
    counts = df.groupBy("land_use").agg(F.count(F.lit(1)).alias("sales"))
    med = exact_median(df, ["land_use"], "_ratio", "median_ratio")
    return null_safe_join(counts, med, ["land_use"]).select("land_use", "sales", "median_ratio")


ASSESSMENT_RATIO_BY_LAND_USE_SQL = """SELECT land_use, count(*) AS sales,
       median(CAST(sale_price AS DOUBLE) / total_value) AS median_ratio
FROM property_sales WHERE sale_price > 0 AND total_value > 0 GROUP BY land_use"""


def parcel_sale_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcels were sold once, twice and so on."""
    per_parcel = (read_property_sales(spark, tables_dir).where(F.col("parcel_id").isNotNull())
                  .groupBy("parcel_id").agg(F.count(F.lit(1)).alias("sales_count")))
    return per_parcel.groupBy("sales_count").agg(F.count(F.lit(1)).alias("parcels"))


PARCEL_SALE_HISTOGRAM_SQL = """SELECT sales_count, count(*) AS parcels FROM (
  SELECT parcel_id, count(*) AS sales_count FROM property_sales WHERE parcel_id IS NOT NULL GROUP BY parcel_id)
GROUP BY sales_count"""


def approx_city_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of sale prices per property city (bounded sketches)."""
    df = (read_property_sales(spark, tables_dir)
          .select(address_city("property_address").alias("city"), "sale_price")
          .where(F.col("city").isNotNull() & F.col("sale_price").isNotNull()))
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.9], accuracy)
    out = df.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("city", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_distinct_parcels_by_city(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact sales and approximate distinct parcels per property city (HyperLogLog++)."""
    df = (read_property_sales(spark, tables_dir)
          .select(address_city("property_address").alias("city"), "parcel_id")
          .where(F.col("city").isNotNull()))
    return df.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"), F.approx_count_distinct("parcel_id", rsd).alias("parcels"))


def sale_price_trend_by_city(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Monthly median sale price per property city, and the median over the trailing `months` months.

    The trailing median is exact over all sales of the window, not a median of
    monthly medians: each sale is counted in the `months` windows that cover
    its month (a fixed fan-out before the map-side combining), then ranked per
    city and window end.
    """
    base = (read_property_sales(spark, tables_dir)
            .select(address_city("property_address").alias("city"),
                    F.trunc(F.to_date("sale_date"), "month").alias("month_start"), "sale_price")
            .where(F.col("city").isNotNull() & F.col("sale_price").isNotNull()))
    monthly = base.groupBy("city", "month_start").agg(F.count(F.lit(1)).alias("sales"))
    monthly_median = exact_median(base, ["city", "month_start"], "sale_price", "median_price")
    fanned = base.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).select(
        "city", F.add_months("month_start", F.col("_k")).alias("month_start"), "sale_price")
    trailing = exact_median(fanned, ["city", "month_start"], "sale_price", f"trailing_{months}m_median")
    return (monthly.join(monthly_median, ["city", "month_start"])
            .join(trailing, ["city", "month_start"], "left")
            .select("city", "month_start", "sales", "median_price", f"trailing_{months}m_median"))


SALE_PRICE_TREND_BY_CITY_SQL = f"""WITH s AS (
  SELECT {_city_sql('property_address')} AS city, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
         sale_price
  FROM property_sales
), b AS (SELECT * FROM s WHERE city IS NOT NULL AND sale_price IS NOT NULL),
m AS (SELECT city, month_start, count(*) AS sales, CAST(median(sale_price) AS DOUBLE) AS median_price
      FROM b GROUP BY city, month_start)
SELECT m.city, m.month_start, m.sales, m.median_price,
       (SELECT CAST(median(b.sale_price) AS DOUBLE) FROM b
        WHERE b.city = m.city AND b.month_start > m.month_start - INTERVAL 12 MONTH
          AND b.month_start <= m.month_start) AS trailing_12m_median
FROM m"""


def owner_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels, recorded sales and total assessed value per owner name; sales without an owner name are left out.

    A parcel counts once, with its latest known assessed value on a row of that owner.
    """
    sales = read_property_sales(spark, tables_dir).where("owner_name IS NOT NULL")
    latest = F.max(F.when(F.col("total_value").isNotNull(), F.struct("sale_date", "unique_id", "total_value")))
    by_parcel = sales.groupBy("owner_name", "parcel_id").agg(
        F.count(F.lit(1)).alias("sales"), latest["total_value"].alias("value"))
    return by_parcel.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("parcels"), F.sum("sales").alias("sales"), F.sum("value").alias("total_assessed_value"))


OWNER_HOLDINGS_SQL = """WITH parcels AS (
  SELECT owner_name, parcel_id, count(*) AS sales,
         first(total_value ORDER BY sale_date DESC, unique_id DESC) FILTER (WHERE total_value IS NOT NULL) AS value
  FROM property_sales WHERE owner_name IS NOT NULL GROUP BY owner_name, parcel_id
)
SELECT owner_name, count(*) AS parcels, CAST(sum(sales) AS BIGINT) AS sales,
       CAST(sum(value) AS BIGINT) AS total_assessed_value
FROM parcels GROUP BY owner_name"""


def absentee_owner_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sales per property city whose owner's address is elsewhere, whatever the letter case and spacing.

    Sales without both addresses, or with one too short to name a street and a city, are left out.
    """
    def parts(address: str):
        return F.transform(F.split(F.upper(address), ","), lambda part: F.trim(F.regexp_replace(part, " +", " ")))

    split = read_property_sales(spark, tables_dir).select(
        parts("property_address").alias("home"), parts("owner_address").alias("owner"))
    known = split.where((F.size("home") >= 2) & (F.size("owner") >= 3) & (F.element_at("home", -1) != ""))
    absent = (F.col("home")[0] != F.col("owner")[0]) | (F.element_at("home", -1) != F.element_at("owner", -2))
    return (known.groupBy(F.element_at("home", -1).alias("city"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(absent).alias("absentee_sales"))
            .withColumn("absentee_share", F.col("absentee_sales") / F.col("sales")))


ABSENTEE_OWNER_SHARE_SQL = """WITH split AS (
  SELECT [trim(regexp_replace(x, ' +', ' ', 'g')) FOR x IN string_split(upper(property_address), ',')] AS home,
         [trim(regexp_replace(x, ' +', ' ', 'g')) FOR x IN string_split(upper(owner_address), ',')] AS owner
  FROM property_sales WHERE property_address IS NOT NULL AND owner_address IS NOT NULL
)
SELECT home[-1] AS city, count(*) AS sales,
       count(*) FILTER (WHERE home[1] <> owner[1] OR home[-1] <> owner[-2]) AS absentee_sales,
       count(*) FILTER (WHERE home[1] <> owner[1] OR home[-1] <> owner[-2]) / count(*) AS absentee_share
FROM split WHERE len(home) >= 2 AND len(owner) >= 3 AND home[-1] <> '' GROUP BY home[-1]"""


#: What the property register keeps of a property, each the latest value known.
PROPERTY_ATTRIBUTES = ("land_use", "owner_name", "owner_address", "tax_district", "acreage", "land_value", "building_value",
                       "total_value", "year_built", "bedrooms", "full_bath", "half_bath")


def property_register(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write a register with one row per property from all its sales, replacing an earlier one.

    A property is a parcel and an address, so units of a condominium parcel stand apart.  Missing
    addresses are filled from other sales of the parcel; spelling differences do not count.
    """
    sales = read_property_sales(spark, tables_dir).select(
        "unique_id", "parcel_id", "property_address", "sale_date", *PROPERTY_ATTRIBUTES)
    filled = cleaning.fill_from_siblings(sales, "property_address", "parcel_id", "unique_id")

    def latest_known(col: str):
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.struct("sale_date", "unique_id"))).alias(col)

    register = filled.groupBy("parcel_id", normalized_address("property_address").alias("address")).agg(
        F.count(F.lit(1)).alias("sales"), F.max(F.to_date("sale_date")).alias("last_sale_date"),
        *map(latest_known, PROPERTY_ATTRIBUTES))
    out_path = out_path or tables.output_path(spark, "tables", f"property_register_{tables.source_tag(tables_dir)}")
    return tables.write_and_read(spark, register, out_path)


PROPERTY_REGISTER_SQL = f"""{FILLED_SALES_SQL}
SELECT parcel_id,
       trim(regexp_replace(regexp_replace(upper(filled_address), ' +,', ',', 'g'), '\\s+', ' ', 'g')) AS address,
       count(*) AS sales, max(sale_day) AS last_sale_date,
       {", ".join(f"first({c} ORDER BY sale_date DESC, unique_id DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                  for c in PROPERTY_ATTRIBUTES)}
FROM filled GROUP BY ALL"""
