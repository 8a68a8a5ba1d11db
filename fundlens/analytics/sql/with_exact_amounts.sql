-- The table `deals` with each amount's decimal form as `exact`. Sums of it are turned back into
-- doubles by way of text, which rounds correctly.
SELECT *, funding_amount::VARCHAR::DECIMAL(38, 14) AS exact FROM deals
