-- 1st and 99th interpolated percentiles per measure.
WITH long AS (
  UNPIVOT (SELECT CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers FROM cells) ON CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers INTO NAME feature VALUE v
)
SELECT feature, quantile_cont(v, 0.01) AS lb, quantile_cont(v, 0.99) AS ub FROM long GROUP BY feature
