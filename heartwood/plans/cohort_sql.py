"""DuckDB reference query for the risk formula."""

LINEAR_RISK_SCORE = """
    SELECT row_id,
           if(isfinite(weight), round(
               0.04e0 * (age - 45) + 0.015e0 * (weight - 75)
               + CASE cholesterol WHEN 'High' THEN 0.70 WHEN 'Medium' THEN 0.35 ELSE 0 END
               + CASE glucose WHEN 'High' THEN 0.55 WHEN 'Medium' THEN 0.25 ELSE 0 END
               + CASE blood_sugar WHEN 'High' THEN 0.65 WHEN 'Medium' THEN 0.30 ELSE 0 END
               + if(smoking = 'Yes', 0.45, 0) + if(drinking = 'Yes', 0.25, 0)
               - if(yoga = 'Yes', 0.22, 0) - if(exercise = 'Yes', 0.30, 0) - if(gym = 'Yes', 0.20, 0),
               6), NULL) AS score,
           1 / (1 + exp(1.2 - score)) AS probability
    FROM patients"""
