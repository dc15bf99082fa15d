-- Repeated rows count once under the metro, and as often as they occur under the division.
WITH placed AS (
    SELECT *, struct_pack(state_fips, county_fips, county, state_abbreviation) AS place FROM msa_counties
), listed (msa, msa_name, place) AS (
    SELECT cbsa_code, cbsa_name, place FROM placed GROUP BY ALL
    UNION ALL
    SELECT msad_code, msad_name, place FROM placed WHERE msad_code IS NOT NULL
)
SELECT msa, msa_name, place.* FROM listed
