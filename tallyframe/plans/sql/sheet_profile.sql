-- Per sheet: rows, header presence and width, blank names, data rows, short rows, widest row.
WITH h AS (
    SELECT sheet, max(len(cells)) AS header_width,
           max(len(list_filter(cells, lambda c: c = ''))) AS n_blank_header_names
    FROM sheet_grid WHERE row_idx = 3 GROUP BY sheet
)
SELECT g.sheet, count(*)::BIGINT AS n_rows, bool_or(g.row_idx = 3) AS has_header,
       max(h.header_width)::INTEGER AS header_width, max(h.n_blank_header_names)::INTEGER AS n_blank_header_names,
       count(*) FILTER (WHERE g.row_idx > 3)::BIGINT AS n_data_rows,
       CASE WHEN bool_or(g.row_idx = 3) THEN count(*) FILTER (WHERE g.row_idx > 3 AND len(g.cells) < h.header_width) END::BIGINT AS n_short_rows,
       max(len(g.cells)) FILTER (WHERE g.row_idx > 3)::INTEGER AS max_width
FROM sheet_grid g LEFT JOIN h ON g.sheet = h.sheet
GROUP BY g.sheet
