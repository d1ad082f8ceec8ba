-- Distinct deployment and product area lookup rows; NULL, empty and all-space areas left out.
SELECT DISTINCT sf_deployment_id, product_area AS old_product_area
FROM deployments
WHERE trim(product_area) <> ''
