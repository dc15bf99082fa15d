"""Compare HARP refinances with the loans they replaced, and audit the links between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import FANNIE, HARP_BATCH, LOAN_KEY
from lienbook.operators.defaults import DEFAULTED
from lienbook.operators.skew import SkewAwareRows
from lienbook.session import union_by_name
from lienbook.storage.scratch import materialize_to_scratch


def harp_refinance_outcomes(loans: DataFrame) -> DataFrame:
    """Return the rate, LTV and balance changes and a default flag for each loan that references a predecessor."""
    join_keys = ["pre_harp_loan_sequence_number", "agency_id"]
    predecessors = loans.selectExpr(
        "loan_sequence_number AS pre_harp_loan_sequence_number",
        "agency_id",
        "struct(vintage, final_zero_balance_code, original_interest_rate, oltv, original_upb) AS old",
    )
    # The join key can be skewed: many loans may reference the same predecessor, such as a placeholder number.
    refinances = SkewAwareRows.split(
        loans.where("pre_harp_loan_sequence_number IS NOT NULL"), join_keys
    )
    return (
        refinances.join(predecessors, "left")
        .frame()
        .selectExpr(
            "agency_id",
            "loan_sequence_number",
            "pre_harp_loan_sequence_number",
            "old IS NOT NULL AS predecessor_found",
            "old.vintage AS predecessor_vintage",
            "old.final_zero_balance_code AS predecessor_zero_balance_code",
            "original_interest_rate - old.original_interest_rate AS rate_change",
            "oltv - old.oltv AS ltv_change",
            "original_upb - old.original_upb AS balance_change",
            f"{DEFAULTED} AS defaulted",
        )
    )


def harp_link_audit(loans: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one row per ``problem`` in each old-to-new loan number link, and one per unlinked HARP loan.

    Fannie's links come from ``mapping`` and Freddie's from ``loans``; both are deduplicated. A link is flagged if its
    old or new number is reused in another link (``repeated_``) or missing from the agency's loans (``unknown_``), or
    if its new loan is not in the HARP batch (``outside_harp``). A HARP loan that is not the new loan of any link is
    ``unlinked``. To avoid a self-join on the links, references are counted per loan number and joined back.
    """
    old_expr = "pre_harp_loan_sequence_number AS old_number"
    fannie = mapping.selectExpr(
        f"{FANNIE.id} AS agency_id",
        old_expr,
        "post_harp_loan_sequence_number AS new_number",
    )
    freddie = loans.selectExpr(
        "agency_id", old_expr, "loan_sequence_number AS new_number"
    ).where("old_number IS NOT NULL")
    links = materialize_to_scratch(
        union_by_name([fannie, freddie]).distinct(), "harp-links"
    )
    loan_refs = links.selectExpr(
        "*",
        "stack(2, 'old', old_number, 'new', new_number) AS (side, loan_sequence_number)",
    )

    ref_counts = (
        union_by_name([loan_refs, loans.select(*LOAN_KEY, "batch")])
        .groupBy(*LOAN_KEY)
        .agg(
            F.expr("count_if(side = 'old') AS as_old"),
            F.expr("count_if(side = 'new') AS as_new"),
            F.expr("bool_or(side IS NULL) AS is_loan"),
            F.expr(f"bool_or(batch <=> '{HARP_BATCH}') AS in_harp"),
        )
    )
    ref_counts = materialize_to_scratch(
        ref_counts.where("as_old + as_new > 0 OR in_harp"), "harp-numbers"
    )

    problems = F.array(
        F.expr("if(if(side = 'old', as_old, as_new) > 1, 'repeated_' || side, NULL)"),
        F.expr("if(is_loan, NULL, 'unknown_' || side)"),
        F.expr("if(side = 'new' AND is_loan AND NOT in_harp, 'outside_harp', NULL)"),
    )
    joined = SkewAwareRows.split(loan_refs, LOAN_KEY).join(ref_counts, "left").frame()
    invalid_links = joined.select(
        *links.columns, F.explode(problems).alias("problem")
    ).where("problem IS NOT NULL")
    unlinked = ref_counts.where("in_harp AND as_new = 0").selectExpr(
        "agency_id", "loan_sequence_number AS new_number", "'unlinked' AS problem"
    )
    return union_by_name([invalid_links, unlinked])
