"""Build the lender dimension shared by sellers and servicers, and track servicing transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import BATCH_KEY, LOAN_KEY
from lienbook.functions.finance import total
from lienbook.operators.history import REPORT_ORDER
from lienbook.operators.skew import SkewAwareRows, Lag, number_rows
from lienbook.session import union_by_name

ROLES = ("seller", "servicer")


def new_lenders(
    loans: DataFrame, history: DataFrame, lender_dim: DataFrame | None = None
) -> DataFrame:
    """Return the lenders missing from ``lender_dim``, with IDs continuing from its maximum ID.

    IDs are assigned in order of first appearance: by agency, then batch, with servicers before sellers. Names are
    matched exactly, so differences in case or whitespace produce separate lenders.
    """
    occurrences = union_by_name(
        [
            history.selectExpr(
                *BATCH_KEY, "servicer_name AS name", "false AS is_seller"
            ),
            loans.selectExpr(
                *BATCH_KEY,
                "stack(2, servicer_name, false, seller_name, true) AS (name, is_seller)",
            ),
        ]
    )
    # Deduplicate first with a hash aggregate; min(struct) alone would sort every history row.
    distinct_occurrences = occurrences.where("name IS NOT NULL").distinct()
    names = distinct_occurrences.groupBy("name").agg(
        F.min(F.struct(*BATCH_KEY, "is_seller")).alias("seen")
    )
    max_id = 0
    if lender_dim is not None:
        names = names.join(lender_dim, "name", "left_anti")
        [(max_id,)] = lender_dim.selectExpr("zeroifnull(max(id))").collect()
    return number_rows(names, ["seen", "name"], "position").selectExpr(
        f"position + {max_id} AS id",
        "name",
        "seen.agency_id AS first_agency_id",
        "seen.batch AS first_batch",
        "if(seen.is_seller, 'seller', 'servicer') AS first_role",
    )


def with_lender_ids(loans: DataFrame, lender_dim: DataFrame) -> DataFrame:
    """Add ``seller_id`` and ``servicer_id`` by looking up each loan's seller and servicer names."""
    for role in ROLES:
        loans = loans.join(
            _lender_lookup_for_role(lender_dim, role), f"{role}_name", "left"
        )
    return loans


def with_lender_names(loans: DataFrame, lender_dim: DataFrame) -> DataFrame:
    """Add ``seller_name`` and ``servicer_name`` by looking up each loan's seller and servicer IDs."""
    for role in ROLES:
        loans = loans.join(
            _lender_lookup_for_role(lender_dim, role), f"{role}_id", "left"
        )
    return loans


def _lender_lookup_for_role(lender_dim: DataFrame, role: str) -> DataFrame:
    return lender_dim.selectExpr(f"id AS {role}_id", f"name AS {role}_name")


def transfer_rows(history: DataFrame) -> DataFrame:
    """Return the history rows whose servicer (``to_servicer``) differs from the loan's previous non-null servicer."""
    reports = history.where("servicer_name IS NOT NULL").selectExpr(
        *LOAN_KEY, *REPORT_ORDER, "batch", "current_upb", "servicer_name AS to_servicer"
    )
    lagged = SkewAwareRows.split(reports, LOAN_KEY).look_back(
        REPORT_ORDER, from_servicer=Lag(F.col("to_servicer"))
    )
    return lagged.frame().where("from_servicer != to_servicer")


def servicing_transfers(transfers: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`transfer_rows` by year, previous servicer and new servicer."""
    return transfers.groupBy(
        F.year("date").alias("report_year"), "from_servicer", "to_servicer"
    ).agg(
        F.count("*").alias("transfers"),
        F.count_distinct(*LOAN_KEY).alias("loans"),
        total("current_upb").alias("balance"),
    )
