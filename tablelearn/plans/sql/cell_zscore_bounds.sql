-- Mean -/+ 3 population standard deviations per measure.
WITH long AS (
  UNPIVOT (SELECT CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers FROM cells) ON CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers INTO NAME feature VALUE v
)
SELECT feature, avg(v) - 3 * stddev_pop(v) AS lb, avg(v) + 3 * stddev_pop(v) AS ub FROM long GROUP BY feature
