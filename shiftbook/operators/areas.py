"""Assignment of reporting area and worker class to attendance rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.operators.lookups import join_listed
from shiftbook.operators.presence import is_office_staff
from shiftbook.operators.rules import Rule, apply_first_match, apply_rules
from shiftbook.settings import DEFAULT_SITE, Site


def assign_area(
    rows: DataFrame, areas: DataFrame, union_duty: Column, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Set `area` and `area_code` by cost centre, then apply the site's area overrides.

    A plant override takes precedence over `union_duty`. Neither changes `area_code`.
    """
    union_rule = Rule("union_area", union_duty, {"area": site.union_area})
    return apply_first_match(
        lookup_area(rows, areas), [*override_plant_area(site), union_rule]
    )


def lookup_area(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Overwrite area and code by cost centre, even with nulls. Unmatched rows are unchanged."""
    updates = {"area": F.col("listed_area"), "area_code": F.col("listed_area_code")}
    rule = Rule("lookup_area", F.col("cost_centre_listed"), updates)
    return apply_rules(join_listed(rows, areas, "cost_centre"), [rule])


def override_plant_area(site: Site) -> list[Rule]:
    return [
        Rule("override_plant_area", F.col("plant") == plant, {"area": area})
        for plant, area in site.plant_areas.items()
    ]


def classify_worker(rows: DataFrame) -> DataFrame:
    """Set `worker_class` from `worker_type`; an unknown (null) type gets a null class."""
    worker_type = F.col("worker_type")
    worker_class = (
        F.when(is_office_staff(), codes.OFFICE_CLASS)
        .when(worker_type == codes.DIRECT_WORKER, codes.DIRECT_CLASS)
        .when(worker_type == codes.INDIRECT_WORKER, codes.INDIRECT_CLASS)
    )
    return rows.withColumn("worker_class", worker_class)
