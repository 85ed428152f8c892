-- Canonical province of a raw "province" value.
CASE province WHEN 'NT' THEN 'North Tessary' WHEN 'UV' THEN 'Upper Vell'
              WHEN 'FI' THEN 'Fenwick Isles' WHEN 'ST' THEN 'Saltmarsh Territories'
              ELSE province END
