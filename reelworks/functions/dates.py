"""Column expressions for parsing dates, generating months and handling landing file names."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.months import LANDING_PREFIX, LANDING_SUFFIX

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; return null for anything else, including ''."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def generate_month_range(
    spark: SparkSession, start_month: date, end_month: date
) -> DataFrame:
    """Return one ``partition_month`` row per month from ``start_month`` to ``end_month``, inclusive."""
    months = F.sequence(
        F.lit(start_month), F.lit(end_month), F.expr("INTERVAL 1 MONTH")
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(months).alias("partition_month")
    )


def landing_name(month: Column) -> Column:
    """Build the landing file name for a month."""
    start_date = month.cast("string")
    end_date = F.last_day(month).cast("string")
    return F.concat(
        F.lit(LANDING_PREFIX), start_date, F.lit("_"), end_date, F.lit(LANDING_SUFFIX)
    )


def looks_like_landing_name(name: Column) -> Column:
    """Check for the landing file prefix and suffix, without validating the rest of the name."""
    return name.startswith(LANDING_PREFIX) & name.endswith(LANDING_SUFFIX)


def parse_month_token(name: Column) -> Column:
    """Parse the second '_'-separated token as a date; return null unless it is the first day of a month."""
    parsed_date = iso_date(F.split_part(name, F.lit("_"), F.lit(2)))
    return F.when(F.dayofmonth(parsed_date) == 1, parsed_date)


def landing_month(name: Column) -> Column:
    """Extract the month from a landing file name; return null unless the name is exactly the expected one."""
    month = parse_month_token(name)
    return F.when(name == landing_name(month), month)
