-- The ledger holds each readable line of the inbox once.
SELECT * FROM read_trade_inbox
