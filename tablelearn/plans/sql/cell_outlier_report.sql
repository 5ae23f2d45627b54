-- Bounds with counts below and above them, and rows with any violation.
WITH long AS (
  UNPIVOT (SELECT CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers FROM cells) ON CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers INTO NAME feature VALUE v
), s AS (
  SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, min(v) AS mn, max(v) AS mx
  FROM long GROUP BY feature
), r0 AS (
  SELECT feature, q1 - 1.5 * (q3 - q1) AS lb0, q3 + 1.5 * (q3 - q1) AS ub0, mn, mx FROM s
), r1 AS (
  SELECT feature,
         CASE WHEN greatest(lb0, mn) > least(ub0, mx) THEN lb0 ELSE greatest(lb0, mn) END AS lb1,
         CASE WHEN greatest(lb0, mn) > least(ub0, mx) THEN ub0 ELSE least(ub0, mx) END AS ub1
  FROM r0
), r2 AS (
  SELECT r1.feature, lb1, ub1,
         CASE WHEN lo IS NULL THEN lb1 ELSE greatest(lb1, lo) END AS lb2,
         CASE WHEN hi IS NULL THEN ub1 ELSE least(ub1, hi) END AS ub2
  FROM r1 LEFT JOIN cell_ranges ON r1.feature = cell_ranges.feature
), b AS (
  SELECT feature, CASE WHEN lb2 > ub2 THEN lb1 ELSE lb2 END AS lb, CASE WHEN lb2 > ub2 THEN ub1 ELSE ub2 END AS ub
  FROM r2
), c AS (
SELECT 'CellSize' AS feature, (SELECT lb FROM b WHERE feature = 'CellSize') AS lb, (SELECT ub FROM b WHERE feature = 'CellSize') AS ub, count(*) FILTER (WHERE CellSize < (SELECT lb FROM b WHERE feature = 'CellSize')) AS n_low, count(*) FILTER (WHERE CellSize > (SELECT ub FROM b WHERE feature = 'CellSize')) AS n_high FROM cells
UNION ALL
SELECT 'CellShape' AS feature, (SELECT lb FROM b WHERE feature = 'CellShape') AS lb, (SELECT ub FROM b WHERE feature = 'CellShape') AS ub, count(*) FILTER (WHERE CellShape < (SELECT lb FROM b WHERE feature = 'CellShape')) AS n_low, count(*) FILTER (WHERE CellShape > (SELECT ub FROM b WHERE feature = 'CellShape')) AS n_high FROM cells
UNION ALL
SELECT 'NucleusDensity' AS feature, (SELECT lb FROM b WHERE feature = 'NucleusDensity') AS lb, (SELECT ub FROM b WHERE feature = 'NucleusDensity') AS ub, count(*) FILTER (WHERE NucleusDensity < (SELECT lb FROM b WHERE feature = 'NucleusDensity')) AS n_low, count(*) FILTER (WHERE NucleusDensity > (SELECT ub FROM b WHERE feature = 'NucleusDensity')) AS n_high FROM cells
UNION ALL
SELECT 'ChromatinTexture' AS feature, (SELECT lb FROM b WHERE feature = 'ChromatinTexture') AS lb, (SELECT ub FROM b WHERE feature = 'ChromatinTexture') AS ub, count(*) FILTER (WHERE ChromatinTexture < (SELECT lb FROM b WHERE feature = 'ChromatinTexture')) AS n_low, count(*) FILTER (WHERE ChromatinTexture > (SELECT ub FROM b WHERE feature = 'ChromatinTexture')) AS n_high FROM cells
UNION ALL
SELECT 'CytoplasmSize' AS feature, (SELECT lb FROM b WHERE feature = 'CytoplasmSize') AS lb, (SELECT ub FROM b WHERE feature = 'CytoplasmSize') AS ub, count(*) FILTER (WHERE CytoplasmSize < (SELECT lb FROM b WHERE feature = 'CytoplasmSize')) AS n_low, count(*) FILTER (WHERE CytoplasmSize > (SELECT ub FROM b WHERE feature = 'CytoplasmSize')) AS n_high FROM cells
UNION ALL
SELECT 'CellAdhesion' AS feature, (SELECT lb FROM b WHERE feature = 'CellAdhesion') AS lb, (SELECT ub FROM b WHERE feature = 'CellAdhesion') AS ub, count(*) FILTER (WHERE CellAdhesion < (SELECT lb FROM b WHERE feature = 'CellAdhesion')) AS n_low, count(*) FILTER (WHERE CellAdhesion > (SELECT ub FROM b WHERE feature = 'CellAdhesion')) AS n_high FROM cells
UNION ALL
SELECT 'MitosisRate' AS feature, (SELECT lb FROM b WHERE feature = 'MitosisRate') AS lb, (SELECT ub FROM b WHERE feature = 'MitosisRate') AS ub, count(*) FILTER (WHERE MitosisRate < (SELECT lb FROM b WHERE feature = 'MitosisRate')) AS n_low, count(*) FILTER (WHERE MitosisRate > (SELECT ub FROM b WHERE feature = 'MitosisRate')) AS n_high FROM cells
UNION ALL
SELECT 'NuclearMembrane' AS feature, (SELECT lb FROM b WHERE feature = 'NuclearMembrane') AS lb, (SELECT ub FROM b WHERE feature = 'NuclearMembrane') AS ub, count(*) FILTER (WHERE NuclearMembrane < (SELECT lb FROM b WHERE feature = 'NuclearMembrane')) AS n_low, count(*) FILTER (WHERE NuclearMembrane > (SELECT ub FROM b WHERE feature = 'NuclearMembrane')) AS n_high FROM cells
UNION ALL
SELECT 'GrowthFactor' AS feature, (SELECT lb FROM b WHERE feature = 'GrowthFactor') AS lb, (SELECT ub FROM b WHERE feature = 'GrowthFactor') AS ub, count(*) FILTER (WHERE GrowthFactor < (SELECT lb FROM b WHERE feature = 'GrowthFactor')) AS n_low, count(*) FILTER (WHERE GrowthFactor > (SELECT ub FROM b WHERE feature = 'GrowthFactor')) AS n_high FROM cells
UNION ALL
SELECT 'OxygenSaturation' AS feature, (SELECT lb FROM b WHERE feature = 'OxygenSaturation') AS lb, (SELECT ub FROM b WHERE feature = 'OxygenSaturation') AS ub, count(*) FILTER (WHERE OxygenSaturation < (SELECT lb FROM b WHERE feature = 'OxygenSaturation')) AS n_low, count(*) FILTER (WHERE OxygenSaturation > (SELECT ub FROM b WHERE feature = 'OxygenSaturation')) AS n_high FROM cells
UNION ALL
SELECT 'Vascularization' AS feature, (SELECT lb FROM b WHERE feature = 'Vascularization') AS lb, (SELECT ub FROM b WHERE feature = 'Vascularization') AS ub, count(*) FILTER (WHERE Vascularization < (SELECT lb FROM b WHERE feature = 'Vascularization')) AS n_low, count(*) FILTER (WHERE Vascularization > (SELECT ub FROM b WHERE feature = 'Vascularization')) AS n_high FROM cells
UNION ALL
SELECT 'InflammationMarkers' AS feature, (SELECT lb FROM b WHERE feature = 'InflammationMarkers') AS lb, (SELECT ub FROM b WHERE feature = 'InflammationMarkers') AS ub, count(*) FILTER (WHERE InflammationMarkers < (SELECT lb FROM b WHERE feature = 'InflammationMarkers')) AS n_low, count(*) FILTER (WHERE InflammationMarkers > (SELECT ub FROM b WHERE feature = 'InflammationMarkers')) AS n_high FROM cells
), removed AS (
  SELECT count(*) AS rows_removed FROM cells WHERE
      coalesce(CellSize < (SELECT lb FROM b WHERE feature = 'CellSize') OR CellSize > (SELECT ub FROM b WHERE feature = 'CellSize'), false)
   OR coalesce(CellShape < (SELECT lb FROM b WHERE feature = 'CellShape') OR CellShape > (SELECT ub FROM b WHERE feature = 'CellShape'), false)
   OR coalesce(NucleusDensity < (SELECT lb FROM b WHERE feature = 'NucleusDensity') OR NucleusDensity > (SELECT ub FROM b WHERE feature = 'NucleusDensity'), false)
   OR coalesce(ChromatinTexture < (SELECT lb FROM b WHERE feature = 'ChromatinTexture') OR ChromatinTexture > (SELECT ub FROM b WHERE feature = 'ChromatinTexture'), false)
   OR coalesce(CytoplasmSize < (SELECT lb FROM b WHERE feature = 'CytoplasmSize') OR CytoplasmSize > (SELECT ub FROM b WHERE feature = 'CytoplasmSize'), false)
   OR coalesce(CellAdhesion < (SELECT lb FROM b WHERE feature = 'CellAdhesion') OR CellAdhesion > (SELECT ub FROM b WHERE feature = 'CellAdhesion'), false)
   OR coalesce(MitosisRate < (SELECT lb FROM b WHERE feature = 'MitosisRate') OR MitosisRate > (SELECT ub FROM b WHERE feature = 'MitosisRate'), false)
   OR coalesce(NuclearMembrane < (SELECT lb FROM b WHERE feature = 'NuclearMembrane') OR NuclearMembrane > (SELECT ub FROM b WHERE feature = 'NuclearMembrane'), false)
   OR coalesce(GrowthFactor < (SELECT lb FROM b WHERE feature = 'GrowthFactor') OR GrowthFactor > (SELECT ub FROM b WHERE feature = 'GrowthFactor'), false)
   OR coalesce(OxygenSaturation < (SELECT lb FROM b WHERE feature = 'OxygenSaturation') OR OxygenSaturation > (SELECT ub FROM b WHERE feature = 'OxygenSaturation'), false)
   OR coalesce(Vascularization < (SELECT lb FROM b WHERE feature = 'Vascularization') OR Vascularization > (SELECT ub FROM b WHERE feature = 'Vascularization'), false)
   OR coalesce(InflammationMarkers < (SELECT lb FROM b WHERE feature = 'InflammationMarkers') OR InflammationMarkers > (SELECT ub FROM b WHERE feature = 'InflammationMarkers'), false)
)
SELECT feature, lb, ub, n_low, n_high, n_low + n_high AS n_total, rows_removed FROM c, removed
