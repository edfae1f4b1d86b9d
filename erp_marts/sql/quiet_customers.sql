-- Customers who bought in the year up to :as_of, but not in its last :quiet_days days.
SELECT
  l.card_code,
  p.card_name,
  MAX(l.day) FILTER (WHERE l.family = 'invoice') AS last_invoice,
  DATEDIFF(:as_of, MAX(l.day) FILTER (WHERE l.family = 'invoice')) AS days_since,
  COUNT(DISTINCT l.doc_entry) FILTER (WHERE l.family = 'invoice') AS invoices,
  CAST(SUM(l.net) AS DECIMAL(38, 6)) AS net_sales
FROM {lines} l
LEFT JOIN {partners} p ON p.card_code = l.card_code
WHERE l.day > ADD_MONTHS(:as_of, -12) AND l.day <= :as_of
GROUP BY l.card_code, p.card_name
HAVING MAX(l.day) FILTER (WHERE l.family = 'invoice') <= DATE_SUB(:as_of, :quiet_days)
