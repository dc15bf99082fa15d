"""Agency metadata and key columns for Fannie Mae and Freddie Mac loans."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Agency:
    """An agency, with the short name used in directory paths and the names of its two staged tables."""

    id: int
    name: str
    short_name: str
    loan_table: str
    history_table: str


FANNIE = Agency(0, "Fannie Mae", "fannie", "fannie_acquisitions", "fannie_performance")
FREDDIE = Agency(
    1, "Freddie Mac", "freddie", "freddie_originations", "freddie_performance"
)
AGENCIES = (FANNIE, FREDDIE)

# Loan numbers are unique only within an agency. The number comes first because it is the more selective sort key.
LOAN_KEY = ["loan_sequence_number", "agency_id"]

# A batch is one agency's quarterly release, or its release for the HARP refinance programme.
BATCH_KEY = ["agency_id", "batch"]
HARP_BATCH = "HARP"
