"""Warehouse table schemas."""

from lienbook.sources import layouts
from lienbook.sources.layouts import MONEY, RATIO, Fields

SPREAD = "decimal(8,3)"

LOANS: Fields = {
    "id": "bigint",
    "agency_id": "int",
    "loan_sequence_number": "string",
    "credit_score": "int",
    "first_payment_date": "date",
    "first_time_homebuyer_flag": "string",
    "maturity_date": "date",
    "msa": "bigint",
    "mip": "int",
    "number_of_units": "int",
    "occupancy_status": "string",
    "ocltv": RATIO,
    "dti": "int",
    "original_upb": MONEY,
    "oltv": RATIO,
    "original_interest_rate": RATIO,
    "channel": "string",
    "prepayment_penalty_flag": "string",
    "product_type": "string",
    "property_state": "string",
    "property_type": "string",
    "postal_code": "int",
    "loan_purpose": "string",
    "original_loan_term": "int",
    "number_of_borrowers": "int",
    "seller_id": "bigint",
    "servicer_id": "bigint",
    "super_conforming_flag": "string",
    "pre_harp_loan_sequence_number": "string",
    "vintage": "int",
    "hpi_index_id": "bigint",
    "hpi_at_origination": "double",
    "final_zero_balance_code": "int",
    "final_zero_balance_date": "date",
    "first_serious_dq_date": "date",
    "sato": SPREAD,
    "co_borrower_credit_score": "int",
    "mortgage_insurance_type": "int",
    "relocation_mortgage_indicator": "string",
}

# Row identifier shared by both history tables: loan, reporting month and arrival sequence number.
_REPORT: Fields = {"loan_id": "bigint", "date": "date", "record_id": "bigint"}

MONTHLY_OBSERVATIONS: Fields = {
    **_REPORT,
    "current_upb": MONEY,
    "previous_upb": MONEY,
    "dq_status": "int",
    "previous_dq_status": "int",
    "loan_age": "int",
    "rmm": "int",
    "repurchase_flag": "string",
    "modification_flag": "string",
    "zero_balance_code": "int",
    "zero_balance_date": "date",
    "current_interest_rate": RATIO,
}

# Cost and recovery columns for both agencies; each agency populates its own. Their definitions differ, so even
# Freddie's net_sales_proceeds and Fannie's net_sale_proceeds are separate columns.
TERMINATION_DETAILS: Fields = {
    "zero_balance_code": "int",
    "zero_balance_date": "date",
    "last_paid_installment_date": "date",
    "mi_recoveries": MONEY,
    "net_sales_proceeds": MONEY,
    "non_mi_recoveries": MONEY,
    "expenses": MONEY,
    "legal_costs": MONEY,
    "maintenance_costs": MONEY,
    "taxes_and_insurance": MONEY,
    "miscellaneous_expenses": MONEY,
    "actual_loss_calculation": MONEY,
    "modification_cost": MONEY,
    "foreclosure_date": "date",
    "disposition_date": "date",
    "foreclosure_costs": MONEY,
    "preservation_and_repair_costs": MONEY,
    "asset_recovery_costs": MONEY,
    "associated_taxes": MONEY,
    "net_sale_proceeds": MONEY,
    "credit_enhancement_proceeds": MONEY,
    "repurchase_make_whole_proceeds": MONEY,
    "other_foreclosure_proceeds": MONEY,
    "non_interest_bearing_upb": MONEY,
    "principal_forgiveness_upb": MONEY,
    "repurchase_make_whole_proceeds_flag": "string",
    "foreclosure_principal_write_off_amount": MONEY,
    "servicing_activity_indicator": "string",
}

TERMINATIONS: Fields = {**_REPORT, **TERMINATION_DETAILS}

# Tables that are loaded and replaced batch by batch.
FACT_TABLES: dict[str, Fields] = {
    "loans": LOANS,
    "monthly_observations": MONTHLY_OBSERVATIONS,
    "zero_balance_monthly_observations": TERMINATIONS,
    "fannie_harp_mapping": layouts.FANNIE_HARP_MAPPING,
}


def _rename_field(fields: Fields, old_name: str, new_name: str) -> Fields:
    return {
        new_name if name == old_name else name: data_type
        for name, data_type in fields.items()
    }


# Tables that are fully overwritten on refresh. Column order matches the lookup files.
LOOKUP_TABLES: dict[str, Fields] = {
    "agencies": {"id": "int", "name": "string"},
    "hpi_indexes": _rename_field(layouts.HPI_INDEXES, "hpi_index_id", "id"),
    "hpi_values": layouts.HPI_VALUES,
    "mortgage_rates": _rename_field(layouts.MORTGAGE_RATES, "rate_month", "month"),
    "raw_msa_county_mappings": layouts.MSA_COUNTIES,
}

# Append-only lender dimension, covering both sellers and servicers.
SERVICERS: Fields = {
    "id": "bigint",
    "name": "string",
    "first_agency_id": "int",
    "first_batch": "string",
    "first_role": "string",
}

TABLES: dict[str, Fields] = {**FACT_TABLES, **LOOKUP_TABLES, "servicers": SERVICERS}

# Expected unique key of each table. The two history tables intentionally retain duplicate months.
KEYS = {
    "loans": ["id"],
    "monthly_observations": ["loan_id", "date"],
    "zero_balance_monthly_observations": ["loan_id", "date"],
    "fannie_harp_mapping": ["pre_harp_loan_sequence_number"],
    "agencies": ["id"],
    "hpi_indexes": ["id"],
    "hpi_values": ["hpi_index_id", "date"],
    "mortgage_rates": ["month"],
    "raw_msa_county_mappings": ["cbsa_code", "msad_code", "state_fips", "county_fips"],
    "servicers": ["name"],
}

# Invalid lines that caused a batch to be rejected.
REJECTED_LINES: Fields = {
    "line_id": "bigint",
    "file_path": "string",
    "line_text": "string",
    "reason": "string",
    "field_name": "string",
}
