-- needs: defaults_by_msa
SELECT lower(state_abbreviation) AS state, county_fips, county, ifnull(msad_name, cbsa_name) AS msa_name,
    default_rate, balance
FROM msa_counties JOIN defaults_by_msa ON msa = ifnull(msad_code, cbsa_code)
WHERE state_abbreviation IN ('CA', 'FL')
