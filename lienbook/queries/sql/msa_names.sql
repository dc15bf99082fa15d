-- A parent metro is listed only if its code is not the finest code of some county.
WITH named (msa, name, is_parent) AS (
    SELECT ifnull(msad_code, cbsa_code), ifnull(msad_name, cbsa_name), false FROM msa_counties
    UNION
    SELECT cbsa_code, cbsa_name, true FROM msa_counties
)
SELECT msa, name FROM named QUALIFY rank() OVER (PARTITION BY msa ORDER BY is_parent) = 1
