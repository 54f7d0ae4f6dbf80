-- Each accepted sheet's figures; one row of nulls if it has none.
SELECT sheet_id, stem, measure, if(categorised, slot, -1)::INT AS slot, figure::INT AS figure
FROM accepted LEFT JOIN figures USING (sheet_id)
