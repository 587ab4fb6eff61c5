-- The seven clustering features per golden row, null as 0.
SELECT * FROM features
