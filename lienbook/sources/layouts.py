"""Published record layouts: each file's field names, in file order, mapped to their Spark data types."""

from collections.abc import Mapping

Fields = Mapping[str, str]

MONEY = "decimal(14,2)"
RATIO = "decimal(7,3)"

FANNIE_ACQUISITION: Fields = {
    "loan_sequence_number": "string",
    "channel": "string",
    "seller_name": "string",
    "original_interest_rate": RATIO,
    "original_upb": MONEY,
    "original_loan_term": "int",
    "origination_date": "string",
    "first_payment_date": "string",
    "original_ltv": RATIO,
    "original_cltv": RATIO,
    "number_of_borrowers": "int",
    "dti": RATIO,
    "credit_score": "int",
    "first_time_homebuyer_indicator": "string",
    "loan_purpose": "string",
    "property_type": "string",
    "number_of_units": "string",
    "occupancy_status": "string",
    "property_state": "string",
    "zip_code": "string",
    "mip": RATIO,
    "product_type": "string",
    "co_borrower_credit_score": "int",
    "mortgage_insurance_type": "int",
    "relocation_mortgage_indicator": "string",
}

FANNIE_PERFORMANCE: Fields = {
    "loan_sequence_number": "string",
    "reporting_period": "date",
    "servicer_name": "string",
    "current_interest_rate": RATIO,
    "current_upb": MONEY,
    "loan_age": "int",
    "rmm": "int",
    "adjusted_rmm": "int",
    "maturity_date": "string",
    "msa": "bigint",
    "dq_status": "string",
    "modification_flag": "string",
    "zero_balance_code": "string",
    "zero_balance_date": "string",
    "last_paid_installment_date": "date",
    "foreclosure_date": "date",
    "disposition_date": "date",
    "foreclosure_costs": MONEY,
    "preservation_and_repair_costs": MONEY,
    "asset_recovery_costs": MONEY,
    "miscellaneous_expenses": MONEY,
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

FANNIE_HARP_MAPPING: Fields = {
    "pre_harp_loan_sequence_number": "string",
    "post_harp_loan_sequence_number": "string",
}

FREDDIE_ORIGINATION: Fields = {
    "credit_score": "string",
    "first_payment_date": "int",
    "first_time_homebuyer_flag": "string",
    "maturity_date": "int",
    "msa": "bigint",
    "mip": "string",
    "number_of_units": "int",
    "occupancy_status": "string",
    "ocltv": RATIO,
    "dti": "string",
    "original_upb": MONEY,
    "oltv": "int",
    "original_interest_rate": RATIO,
    "channel": "string",
    "prepayment_penalty_flag": "string",
    "product_type": "string",
    "property_state": "string",
    "property_type": "string",
    "postal_code": "string",
    "loan_sequence_number": "string",
    "loan_purpose": "string",
    "original_loan_term": "int",
    "number_of_borrowers": "int",
    "seller_name": "string",
    "servicer_name": "string",
    "super_conforming_flag": "string",
}

FREDDIE_HARP_ORIGINATION: Fields = {
    **FREDDIE_ORIGINATION,
    "pre_harp_loan_sequence_number": "string",
}

FREDDIE_PERFORMANCE: Fields = {
    "loan_sequence_number": "string",
    "reporting_period": "date",
    "current_upb": MONEY,
    "dq_status": "string",
    "loan_age": "int",
    "rmm": "int",
    "repurchase_flag": "string",
    "modification_flag": "string",
    "zero_balance_code": "string",
    "zero_balance_effective_date": "int",
    "current_interest_rate": RATIO,
    "current_deferred_upb": MONEY,
    "ddlpi": "int",
    "mi_recoveries": MONEY,
    "net_sales_proceeds": "string",
    "non_mi_recoveries": MONEY,
    "expenses": MONEY,
    "legal_costs": MONEY,
    "maintenance_costs": MONEY,
    "taxes_and_insurance": MONEY,
    "miscellaneous_expenses": MONEY,
    "actual_loss_calculation": MONEY,
    "modification_cost": MONEY,
}

HPI_NATIONAL: Fields = {
    "division": "string",
    "yr": "int",
    "qtr": "int",
    "index_po_not_seasonally_adjusted": "double",
}
HPI_STATE: Fields = {
    "state": "string",
    "yr": "int",
    "qtr": "int",
    "index_nsa": "double",
}
HPI_METRO_PURCHASE: Fields = {
    "cbsa": "bigint",
    "metro_name": "string",
    "yr": "int",
    "qtr": "int",
    "index_nsa": "double",
}
HPI_METRO_ALL: Fields = {
    "metro_name": "string",
    "cbsa": "bigint",
    "yr": "int",
    "qtr": "int",
    "index_nsa": "string",
    "index_change": "string",
}

HPI_INDEXES: Fields = {
    "hpi_index_id": "bigint",
    "name": "string",
    "type": "string",
    "first_date": "date",
}
HPI_VALUES: Fields = {"hpi_index_id": "bigint", "date": "date", "hpi": "double"}

MORTGAGE_RATES: Fields = {
    "rate_month": "date",
    "rate_30_year": RATIO,
    "points_30_year": RATIO,
    "zero_point_rate_30_year": RATIO,
    "rate_15_year": RATIO,
    "points_15_year": RATIO,
    "zero_point_rate_15_year": RATIO,
}

MSA_COUNTIES: Fields = {
    "cbsa_code": "bigint",
    "msad_code": "bigint",
    "csa_code": "bigint",
    "cbsa_name": "string",
    "msa_type": "string",
    "msad_name": "string",
    "csa_name": "string",
    "county": "string",
    "state": "string",
    "state_fips": "int",
    "county_fips": "int",
    "county_type": "string",
    "state_abbreviation": "string",
}


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string for a Spark reader."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
