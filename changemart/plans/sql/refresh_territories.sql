SELECT 'rows:dim_territories' AS "check", count(*) AS value, false AS violation FROM dim_territories
UNION ALL SELECT 'rows:fact_employee_territories', count(*), false FROM fact_employee_territories
UNION ALL SELECT 'duplicate_assignments', count(*) - count(DISTINCT (employee_key, territory_key)),
                 count(*) > count(DISTINCT (employee_key, territory_key)) FROM fact_employee_territories
UNION ALL SELECT 'orphan_employee', count(*), count(*) > 0 FROM fact_employee_territories
          WHERE employee_key NOT IN (SELECT employee_key FROM dim_employees)
UNION ALL SELECT 'orphan_territory', count(*), count(*) > 0 FROM fact_employee_territories
          WHERE territory_key NOT IN (SELECT territory_key FROM dim_territories)
