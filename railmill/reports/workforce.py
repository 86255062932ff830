"""Staff posting and salary reports. Pending transfer orders are not applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.entities.places import divisions, zones
from railmill.functions.amounts import TOTAL_TYPE, or_zero, rounded_mean, total
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.operators.ranking import add_row_numbers
from railmill.sources.railway import Source, open_railway


def staff_postings(
    spark: SparkSession, source: Source, *, staff: FilterValues = None
) -> DataFrame:
    """Return the role, salary and posting of each employee with a known division and zone.

    The zone comes from the employee's record, even if the division belongs to a different zone.
    """
    railway = open_railway(spark, source)
    staff_columns = ("staff_id", "staff_name", "staff_role", "salary", "phone", "email")
    division_names = divisions(railway).select("division_id", "division_name")
    return (
        narrow(railway.rows("staff"), staff, "staff_id")
        .transform(join_skewed, division_names, ["division_id"])
        .transform(join_skewed, zones(railway), ["zone_id"])
        .join(railway.rows("stations", "station_name", "city"), "station_id", "left")
        .select(*staff_columns, "station_name", "city", "division_name", "zone_name")
    )


def staff_by_role(
    spark: SparkSession, source: Source, *, roles: FilterValues = None
) -> DataFrame:
    """Return a staff directory with row numbers ordered by name within each role."""
    posting_columns = ("dept_id", "station_id", "division_id", "zone_id")
    staff = open_railway(spark, source).rows(
        "staff",
        "staff_name",
        "staff_role",
        *posting_columns,
        "phone",
        "email",
        "salary",
    )
    filtered_df = narrow(staff, roles, "staff_role")
    return add_row_numbers(
        filtered_df, "position_in_role", ["staff_role"], ["staff_name", "staff_id"]
    )


def station_ticket_checkers(
    spark: SparkSession, source: Source, *, stations: FilterValues = None
) -> DataFrame:
    """Return the ticket checkers at each station and the fines they collected."""
    railway = open_railway(spark, source)
    checkers = railway.rows("staff").select(
        "staff_id", F.col("staff_name").alias("ticket_checker"), "checker.*"
    )
    return (
        narrow(checkers, stations, "station_id")
        .join(railway.rows("stations", "station_name"), "station_id")
        .select("staff_id", "station_id", "station_name", "ticket_checker", "fine_log")
        .orderBy("station_id", "ticket_checker", "staff_id")
    )


def train_crew(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per driver and guard pair for each train, with nulls for unfilled roles.

    Unfilled roles are unioned in as separate rows, because an outer join could not split a
    skewed train key.
    """
    railway = open_railway(spark, source)
    trains = railway.keys("trains")

    def get_assignments(role: str) -> DataFrame:
        assigned = railway.rows("staff").select(
            f"{role}.train_id",
            F.col("staff_id").alias(f"{role}_id"),
            F.col("staff_name").alias(f"{role}_name"),
        )
        unassigned = trains.join(
            assigned.select("train_id").distinct(), "train_id", "left_anti"
        )
        return assigned.join(trains, "train_id").unionByName(
            unassigned, allowMissingColumns=True
        )

    crews = join_skewed(
        get_assignments("driver"), get_assignments("guard"), ["train_id"]
    )
    return crews.orderBy("train_id", "driver_id", "guard_id")


def department_salaries(
    spark: SparkSession, source: Source, *, high_salary: int = 100000
) -> DataFrame:
    """Return salary statistics and the headcount earning above ``high_salary`` per department."""
    # Cast to a wider decimal first so floating-point error does not affect rounding ties.
    salary_stddev = F.stddev_samp("salary").cast("decimal(28,8)").cast(TOTAL_TYPE)
    return (
        open_railway(spark, source)
        .padded("staff")
        .groupBy("dept_id", "dept_name")
        .agg(
            F.count("staff_id").alias("total_staff"),
            rounded_mean("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            salary_stddev.alias("salary_stddev"),
            F.count_if(F.col("salary") > high_salary).alias("high_earners"),
        )
        .orderBy(F.desc_nulls_last("avg_salary"), "dept_id", "dept_name")
    )


def division_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Return headcount (zero if unstaffed) and mean salary per division, largest first."""
    railway = open_railway(spark, source)
    staffing = (
        railway.rows("staff")
        .groupBy("division_id")
        .agg(
            F.count("*").alias("staff_count"),
            rounded_mean("salary").alias("avg_salary"),
        )
    )
    return (
        divisions(railway)
        .join(staffing, "division_id", "left")
        .select(
            "division_id",
            "division_name",
            "zone_name",
            or_zero("staff_count"),
            "avg_salary",
        )
        .orderBy(F.desc("staff_count"), "division_id")
    )


def role_salaries(spark: SparkSession, source: Source) -> DataFrame:
    """Return headcount and salary cost per unnormalised role name, highest cost first."""
    return (
        open_railway(spark, source)
        .rows("staff")
        .groupBy("staff_role")
        .agg(F.count("*").alias("staff_count"), total("salary").alias("total_salary"))
        .withColumn(
            "avg_salary", F.col("total_salary").cast("double") / F.col("staff_count")
        )
        .orderBy(F.desc("total_salary"), "staff_role")
    )
