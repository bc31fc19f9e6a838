-- Pairs of pay slips that break an ordering rule, by rule. Variables t10 and t2
-- are in text order.
SELECT 10005 AS rule_id, a.rid AS first_rid, b.rid AS second_rid
FROM payslips a JOIN payslips b ON a.SlipNo < b.SlipNo AND a.IssuedAt > b.IssuedAt
UNION ALL
SELECT 10003, a.rid, b.rid
FROM payslips a JOIN payslips b ON a.Gross > b.Gross AND a.Tax < b.Tax
UNION ALL
SELECT 10000, a.rid, b.rid
FROM payslips a JOIN payslips b ON a.SlipNo < b.SlipNo AND a.IssuedAt >= b.IssuedAt AND a.Gross <> b.Gross
UNION ALL
SELECT 10004, a.rid, b.rid
FROM payslips a JOIN payslips b ON b.SlipNo > a.SlipNo AND b.Gross < a.Gross AND b.Tax > a.Tax
