-- The run context, with the error texts for closed periods.
-- uses: run_context
SELECT *, concat(
    if(purchasing_open, '', ' |Purchasing Period Not Open for the date 28-JUN-24'),
    if(inventory_open, '', ' |Inventory Accounting period Not Open for the date 28-JUN-24')
) AS period_text
FROM run_context
