-- Measures clipped to their interquartile bounds; nulls stay null.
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
SELECT sample_id,
       CASE WHEN CellSize < (SELECT lb FROM b WHERE feature = 'CellSize') THEN (SELECT lb FROM b WHERE feature = 'CellSize') WHEN CellSize > (SELECT ub FROM b WHERE feature = 'CellSize') THEN (SELECT ub FROM b WHERE feature = 'CellSize') ELSE CellSize END AS CellSize,
       CASE WHEN CellShape < (SELECT lb FROM b WHERE feature = 'CellShape') THEN (SELECT lb FROM b WHERE feature = 'CellShape') WHEN CellShape > (SELECT ub FROM b WHERE feature = 'CellShape') THEN (SELECT ub FROM b WHERE feature = 'CellShape') ELSE CellShape END AS CellShape,
       CASE WHEN NucleusDensity < (SELECT lb FROM b WHERE feature = 'NucleusDensity') THEN (SELECT lb FROM b WHERE feature = 'NucleusDensity') WHEN NucleusDensity > (SELECT ub FROM b WHERE feature = 'NucleusDensity') THEN (SELECT ub FROM b WHERE feature = 'NucleusDensity') ELSE NucleusDensity END AS NucleusDensity,
       CASE WHEN ChromatinTexture < (SELECT lb FROM b WHERE feature = 'ChromatinTexture') THEN (SELECT lb FROM b WHERE feature = 'ChromatinTexture') WHEN ChromatinTexture > (SELECT ub FROM b WHERE feature = 'ChromatinTexture') THEN (SELECT ub FROM b WHERE feature = 'ChromatinTexture') ELSE ChromatinTexture END AS ChromatinTexture,
       CASE WHEN CytoplasmSize < (SELECT lb FROM b WHERE feature = 'CytoplasmSize') THEN (SELECT lb FROM b WHERE feature = 'CytoplasmSize') WHEN CytoplasmSize > (SELECT ub FROM b WHERE feature = 'CytoplasmSize') THEN (SELECT ub FROM b WHERE feature = 'CytoplasmSize') ELSE CytoplasmSize END AS CytoplasmSize,
       CASE WHEN CellAdhesion < (SELECT lb FROM b WHERE feature = 'CellAdhesion') THEN (SELECT lb FROM b WHERE feature = 'CellAdhesion') WHEN CellAdhesion > (SELECT ub FROM b WHERE feature = 'CellAdhesion') THEN (SELECT ub FROM b WHERE feature = 'CellAdhesion') ELSE CellAdhesion END AS CellAdhesion,
       CASE WHEN MitosisRate < (SELECT lb FROM b WHERE feature = 'MitosisRate') THEN (SELECT lb FROM b WHERE feature = 'MitosisRate') WHEN MitosisRate > (SELECT ub FROM b WHERE feature = 'MitosisRate') THEN (SELECT ub FROM b WHERE feature = 'MitosisRate') ELSE MitosisRate END AS MitosisRate,
       CASE WHEN NuclearMembrane < (SELECT lb FROM b WHERE feature = 'NuclearMembrane') THEN (SELECT lb FROM b WHERE feature = 'NuclearMembrane') WHEN NuclearMembrane > (SELECT ub FROM b WHERE feature = 'NuclearMembrane') THEN (SELECT ub FROM b WHERE feature = 'NuclearMembrane') ELSE NuclearMembrane END AS NuclearMembrane,
       CASE WHEN GrowthFactor < (SELECT lb FROM b WHERE feature = 'GrowthFactor') THEN (SELECT lb FROM b WHERE feature = 'GrowthFactor') WHEN GrowthFactor > (SELECT ub FROM b WHERE feature = 'GrowthFactor') THEN (SELECT ub FROM b WHERE feature = 'GrowthFactor') ELSE GrowthFactor END AS GrowthFactor,
       CASE WHEN OxygenSaturation < (SELECT lb FROM b WHERE feature = 'OxygenSaturation') THEN (SELECT lb FROM b WHERE feature = 'OxygenSaturation') WHEN OxygenSaturation > (SELECT ub FROM b WHERE feature = 'OxygenSaturation') THEN (SELECT ub FROM b WHERE feature = 'OxygenSaturation') ELSE OxygenSaturation END AS OxygenSaturation,
       CASE WHEN Vascularization < (SELECT lb FROM b WHERE feature = 'Vascularization') THEN (SELECT lb FROM b WHERE feature = 'Vascularization') WHEN Vascularization > (SELECT ub FROM b WHERE feature = 'Vascularization') THEN (SELECT ub FROM b WHERE feature = 'Vascularization') ELSE Vascularization END AS Vascularization,
       CASE WHEN InflammationMarkers < (SELECT lb FROM b WHERE feature = 'InflammationMarkers') THEN (SELECT lb FROM b WHERE feature = 'InflammationMarkers') WHEN InflammationMarkers > (SELECT ub FROM b WHERE feature = 'InflammationMarkers') THEN (SELECT ub FROM b WHERE feature = 'InflammationMarkers') ELSE InflammationMarkers END AS InflammationMarkers
FROM cells
