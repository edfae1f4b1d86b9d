-- Partner dimension: partners with an address and their territory.
SELECT p.card_code, p.card_name, p.card_type, p.group_code, p.channel, p.address, p.terr_id,
  t.province, t.area, t.region_name
FROM partners p LEFT JOIN territories t ON t.territory = p.terr_id WHERE p.address IS NOT NULL
