-- The lines of the archive tool's listings.
SELECT listing_id, run_id, kind, listed_at, line_no, regexp_replace(piece, '\r$', '') AS line
FROM listings, unnest(string_split(body, chr(10))) WITH ORDINALITY AS p(piece, line_no)
