"""Metropolitan statistical area (MSA) and county lookups, and default rates as JSON for choropleth maps.

A large MSA is split into divisions, and its loans are normally coded to the division.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.functions.keys import geo_key
from lienbook.session import create_small_dataframe

MAPPED_STATES = ("CA", "FL")

_MSA = "coalesce(msad_code, cbsa_code)"
_MSA_NAME = "coalesce(msad_name, cbsa_name)"
_COUNTY = ["state_fips", "county_fips", "county", "state_abbreviation"]


def msa_names(counties: DataFrame) -> DataFrame:
    """Build a code-to-name lookup covering divisions, undivided MSAs and the parent MSAs of divisions."""
    leaf_areas = counties.selectExpr(f"{_MSA} AS msa", f"{_MSA_NAME} AS name")
    parents = counties.selectExpr("cbsa_code AS msa", "cbsa_name AS name").join(
        leaf_areas, "msa", "left_anti"
    )
    return leaf_areas.union(parents).distinct()


def msa_county_mapping(counties: DataFrame) -> DataFrame:
    """Map every MSA and division to its counties. A county in a divided MSA is listed under both."""
    msas = counties.selectExpr(
        "cbsa_code AS msa", "cbsa_name AS msa_name", *_COUNTY
    ).distinct()
    divisions = counties.selectExpr(
        "msad_code AS msa", "msad_name AS msa_name", *_COUNTY
    ).where("msa IS NOT NULL")
    return msas.union(divisions)


def county_default_rates(
    by_msa: DataFrame, counties: DataFrame, states: Sequence[str] = MAPPED_STATES
) -> DataFrame:
    """Join each county in ``states`` to its MSA's default rate and balance.

    The balance is the MSA total, repeated for each county, so it must not be summed.
    """
    state_counties = counties.where(
        F.col("state_abbreviation").isin(*states)
    ).selectExpr(
        f"{_MSA} AS msa",
        "lower(state_abbreviation) AS state",
        "county_fips",
        "county",
        f"{_MSA_NAME} AS msa_name",
    )
    return state_counties.join(
        by_msa.select("msa", "default_rate", "balance"), "msa"
    ).drop("msa")


def state_map_json(by_state: DataFrame) -> DataFrame:
    """Return one row whose ``json_text`` is an array of state map keys and default rates, sorted by state."""
    areas = by_state.where("property_state IS NOT NULL")
    return areas.agg(_json_array(["property_state"], geo_key("property_state")))


def county_map_json(
    county_rates: DataFrame, states: Sequence[str] = MAPPED_STATES
) -> DataFrame:
    """Return one row per state whose ``json_text`` is an array of its counties sorted by name, or ``[]`` if none."""
    sort_cols = ["county", "county_fips", "msa_name", "default_rate"]
    arrays = county_rates.groupBy("state").agg(
        _json_array(sort_cols, geo_key("state", "county_fips"), "msa_name")
    )
    states_df = create_small_dataframe(
        county_rates.sparkSession, [[state.lower()] for state in states], "state string"
    )
    return states_df.join(arrays, "state", "left").fillna({"json_text": "[]"})


def _json_array(sort_cols: Sequence[str], map_key: Column, *extra_cols: str) -> Column:
    """Collect map areas into a JSON array of objects, sorted with nulls last. A map has only a few dozen areas."""
    # Cast to variant so the rate serialises as a plain number: 0.0001 and 0, where a double gives 1.0E-4 and 0.0.
    value = F.expr("CAST(CAST(default_rate AS decimal(38,4)) AS variant) AS value")
    area_json = F.to_json(
        F.struct(map_key.alias("hc-key"), value, *extra_cols),
        {"ignoreNullFields": "true"},
    )
    sort_key = F.struct(
        *[part for name in sort_cols for part in (F.isnull(name), name)]
    )
    entries = F.sort_array(F.collect_list(F.struct(sort_key, area_json.alias("text"))))
    return F.concat(F.lit("["), F.array_join(entries["text"], ","), F.lit("]")).alias(
        "json_text"
    )
