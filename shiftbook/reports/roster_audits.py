"""Audits of roster data quality and of changes between roster issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import NO_ABSENCE
from shiftbook.functions.choices import case_when
from shiftbook.functions.text import fold_name
from shiftbook.operators.lookups import validate_code_tables, join_listed
from shiftbook.operators.roster import ISSUE_KEY, get_current_roster, get_roster_issues
from shiftbook.schemas import EMPLOYEE_DAY_KEY, ROSTER
from shiftbook.sources.inputs import read_input

_DETAIL_COLUMNS = (
    "full_name",
    "cost_centre",
    "worker_type",
    "absence_code",
    "work_code",
    "plant",
)

# Maps each coded roster column to its lookup table and the lookup column that attendance requires.
_LOOKUP_BY_FIELD = {
    "cost_centre": ("areas", "area"),
    "work_code": ("shift_codes", "shift"),
    "absence_code": ("absence_codes", "status"),
}


def roster_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees added, removed or changed by each roster reissue, with changed columns.

    Each issue is compared with the previous issue for the same date, as a set of rows per employee.
    `changed_columns` is empty if the rows differ but every column has the same set of values.
    """
    roster = read_input(spark, data_dir, "roster")
    previous_file_seq = F.lag("file_seq").over(
        Window.partitionBy("work_date").orderBy("file_seq")
    )
    issue_pairs = (
        get_roster_issues(roster)
        .select(
            "work_date",
            F.col("file_seq").alias("later"),
            previous_file_seq.alias("earlier"),
        )
        .filter(F.col("earlier").isNotNull())
        .withColumn("file_seq", F.explode(F.array("earlier", "later")))
    )
    # Two sets differ if an element appears in only one of them. Grouping sets check this for whole
    # rows and for each column in one pass, without collecting an employee's values into a list.
    group_keys = [*EMPLOYEE_DAY_KEY, "earlier", "later"]
    grouped_column = case_when(
        (F.grouping(name) == 0, name) for name in _DETAIL_COLUMNS
    )
    membership = (
        roster.join(F.broadcast(issue_pairs), ISSUE_KEY)
        .groupingSets(
            [
                [*group_keys, *_DETAIL_COLUMNS],
                *([*group_keys, name] for name in _DETAIL_COLUMNS),
            ],
            *group_keys,
            *_DETAIL_COLUMNS,
        )
        .agg(
            F.when(F.grouping_id() != 0, grouped_column).alias("column"),
            F.bool_or(F.col("file_seq") == F.col("earlier")).alias("in_earlier"),
            F.bool_or(F.col("file_seq") == F.col("later")).alias("in_later"),
        )
    )
    in_one_issue_only = F.col("in_earlier") != F.col("in_later")
    changed_column = F.when(in_one_issue_only, F.col("column"))
    changed_columns = (
        F.when(F.bool_or(changed_column == name), name) for name in _DETAIL_COLUMNS
    )
    change_type = F.when(~F.bool_or("in_earlier"), "added").when(
        ~F.bool_or("in_later"), "removed"
    )
    return (
        membership.groupBy(*group_keys)
        .agg(
            F.bool_or(in_one_issue_only).alias("differs"),
            change_type.otherwise("changed").alias("change"),
            F.when(change_type.isNull(), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
        .filter("differs")
        .select(
            "work_date",
            F.col("later").alias("file_seq"),
            "employee_id",
            F.col("earlier").alias("previous_file_seq"),
            "change",
            "changed_columns",
        )
    )


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster codes the lookup tables don't resolve, and the employees and dates affected.

    Returns one row per field and code. `problem` is 'missing' for a null or empty code, 'unlisted'
    if it is not in the lookup table, and 'incomplete' if its area, shift or status is null.
    """
    lookup_tables = validate_code_tables(
        **{
            name: read_input(spark, data_dir, name)
            for name, _ in _LOOKUP_BY_FIELD.values()
        }
    )
    roster = get_current_roster(read_input(spark, data_dir, "roster"))
    for field, (name, _) in _LOOKUP_BY_FIELD.items():
        roster = join_listed(roster, lookup_tables[name], field)
    findings = F.array(
        *(
            _build_finding(field, required_column)
            for field, (_, required_column) in _LOOKUP_BY_FIELD.items()
        )
    )
    return (
        roster.select(*ROSTER.names, F.inline(findings))
        .filter(F.col("problem").isNotNull())
        .distinct()
        .groupBy("field", "code", "problem")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("employees"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
    )


def employee_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees rostered under more than one name, including in superseded issues.

    `usual_name` is the spelling seen on the most dates. `folded_names` is the number of distinct
    names after normalizing case, spacing and Polish diacritics, so a value of 1 means the variants
    differ only in formatting.
    """
    return (
        read_input(spark, data_dir, "roster")
        .filter(F.col("full_name").isNotNull())
        .groupBy("employee_id", "full_name")
        .agg(F.count_distinct("work_date").alias("days"))
        .groupBy("employee_id", fold_name(F.col("full_name")))
        .agg(
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("days"), "full_name")).alias("usual"),
        )
        .groupBy("employee_id")
        .agg(
            F.sum("spellings").alias("spellings"),
            F.min("usual")["full_name"].alias("usual_name"),
            F.count("*").alias("folded_names"),
        )
        .filter(F.col("spellings") > 1)
    )


def _build_finding(field: str, required_column: str) -> Column:
    code = F.col(field).cast("string")
    problem = (
        F.when(code.isNull() | (code == ""), "missing")
        .when(F.col(f"{field}_listed").isNull(), "unlisted")
        .when(F.col(f"listed_{required_column}").isNull(), "incomplete")
    )
    if field == "absence_code":
        problem = F.when(F.col(field) != NO_ABSENCE, problem)
    return F.struct(
        F.lit(field).alias("field"), code.alias("code"), problem.alias("problem")
    )
