-- Canonical country of a raw "country_region" value.
CASE country_region
    WHEN 'Korvana, South' THEN 'South Korvana' WHEN 'Talvoria*' THEN 'Talvoria'
    WHEN 'Mirevia (East)' THEN 'East Mirevia' WHEN 'Duskar Rep.' THEN 'Duskar Republic'
    WHEN 'Cabo Lindar' THEN 'Cape Lindar' WHEN 'Arvenia, Union of' THEN 'Union of Arvenia'
    ELSE country_region END
