-- needs: standin_frame
-- Stand-in regional stress index from the order and line-item tables.
SELECT r_name, date, macro_stress_index, financial_stress_index, overall_stress_index FROM standin_frame WHERE overall_stress_index IS NOT NULL
