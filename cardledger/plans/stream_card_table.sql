-- The streaming card table, drained, holds every card with a current limit or balance.
SELECT * FROM ({{merge_card_state}})
