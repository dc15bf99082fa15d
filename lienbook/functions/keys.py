"""Deterministic keys and code mappings derived from a single row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGULAR_LOAN_NUMBER = r"\A[0-9A-Z]{12}\z"
_REGULAR_IDS = 36**12
_SPARE_IDS = 2**63 - _REGULAR_IDS


def loan_id(agency_id: Column, loan_number: Column) -> Column:
    """Build a deterministic 64-bit surrogate key for a loan, without a shared counter.

    Hashes would start to collide at a few billion loans, so a standard loan number (twelve digits or uppercase letters)
    is decoded as a base-36 integer, which is collision-free. Other numbers are hashed into the range above those ids,
    and the loader checks them for collisions. The second agency uses the negative range.
    """
    decoded = F.conv(loan_number, 36, 10).try_cast("bigint")
    hashed = F.pmod(F.xxhash64(loan_number), F.lit(_SPARE_IDS)) + _REGULAR_IDS
    magnitude = F.when(loan_number.rlike(_REGULAR_LOAN_NUMBER), decoded).when(
        F.isnotnull(loan_number), hashed
    )
    return magnitude.bitwiseXOR(-agency_id)


def geo_key(state: Column | str, county_fips: Column | str | None = None) -> Column:
    """Build the map region key for a state (``us-ca``) or a county (``us-ca-037``)."""
    state_key = F.concat(F.lit("us-"), F.lower(state))
    if county_fips is None:
        return state_key
    return F.when(
        F.isnotnull(county_fips),
        F.concat(state_key, F.format_string("-%03d", county_fips)),
    )


def recode(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code in ``mapping`` by exact match, returning null for unmapped codes."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), code
    )
