-- Interquartile bounds per measure, narrowed by the observed range and then the documented range.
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
)
SELECT feature, lb, ub FROM b
