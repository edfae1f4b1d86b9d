-- Partners with a non-zero balance, ordered by type, balance descending, code.
SELECT card_code, card_name, card_type, balance, balance_fc, balance_sys FROM partners WHERE balance <> 0
ORDER BY card_type ASC, balance DESC, card_code ASC
