-- Periods of unchanged status, cancellation and paid amount per document.
WITH v AS (
  SELECT family, doc_entry, update_date, doc_status, canceled, paid_sum FROM doc_headers
  QUALIFY row_number() OVER (PARTITION BY family, doc_entry, update_date ORDER BY extracted_at DESC NULLS LAST,
    paid_sum DESC NULLS LAST, doc_status DESC NULLS LAST, canceled DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(doc_status) OVER w IS DISTINCT FROM doc_status
    OR lag(canceled) OVER w IS DISTINCT FROM canceled OR lag(paid_sum) OVER w IS DISTINCT FROM paid_sum AS starts
  FROM v WINDOW w AS (PARTITION BY family, doc_entry ORDER BY update_date NULLS FIRST)
)
SELECT family, doc_entry, update_date AS valid_from,
  lead(update_date) OVER w AS valid_to, doc_status, canceled, paid_sum,
  lead(update_date) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY family, doc_entry ORDER BY update_date NULLS FIRST)
