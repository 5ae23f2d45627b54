-- n, min, max, mean and sample sd of each measure.
SELECT 'CellSize' AS feature, count(CellSize) AS n, min(CellSize) AS min, max(CellSize) AS max, avg(CellSize) AS mean, CASE WHEN count(CellSize) >= 2 THEN stddev_samp(CellSize) END AS sd FROM cells
UNION ALL
SELECT 'CellShape' AS feature, count(CellShape) AS n, min(CellShape) AS min, max(CellShape) AS max, avg(CellShape) AS mean, CASE WHEN count(CellShape) >= 2 THEN stddev_samp(CellShape) END AS sd FROM cells
UNION ALL
SELECT 'NucleusDensity' AS feature, count(NucleusDensity) AS n, min(NucleusDensity) AS min, max(NucleusDensity) AS max, avg(NucleusDensity) AS mean, CASE WHEN count(NucleusDensity) >= 2 THEN stddev_samp(NucleusDensity) END AS sd FROM cells
UNION ALL
SELECT 'ChromatinTexture' AS feature, count(ChromatinTexture) AS n, min(ChromatinTexture) AS min, max(ChromatinTexture) AS max, avg(ChromatinTexture) AS mean, CASE WHEN count(ChromatinTexture) >= 2 THEN stddev_samp(ChromatinTexture) END AS sd FROM cells
UNION ALL
SELECT 'CytoplasmSize' AS feature, count(CytoplasmSize) AS n, min(CytoplasmSize) AS min, max(CytoplasmSize) AS max, avg(CytoplasmSize) AS mean, CASE WHEN count(CytoplasmSize) >= 2 THEN stddev_samp(CytoplasmSize) END AS sd FROM cells
UNION ALL
SELECT 'CellAdhesion' AS feature, count(CellAdhesion) AS n, min(CellAdhesion) AS min, max(CellAdhesion) AS max, avg(CellAdhesion) AS mean, CASE WHEN count(CellAdhesion) >= 2 THEN stddev_samp(CellAdhesion) END AS sd FROM cells
UNION ALL
SELECT 'MitosisRate' AS feature, count(MitosisRate) AS n, min(MitosisRate) AS min, max(MitosisRate) AS max, avg(MitosisRate) AS mean, CASE WHEN count(MitosisRate) >= 2 THEN stddev_samp(MitosisRate) END AS sd FROM cells
UNION ALL
SELECT 'NuclearMembrane' AS feature, count(NuclearMembrane) AS n, min(NuclearMembrane) AS min, max(NuclearMembrane) AS max, avg(NuclearMembrane) AS mean, CASE WHEN count(NuclearMembrane) >= 2 THEN stddev_samp(NuclearMembrane) END AS sd FROM cells
UNION ALL
SELECT 'GrowthFactor' AS feature, count(GrowthFactor) AS n, min(GrowthFactor) AS min, max(GrowthFactor) AS max, avg(GrowthFactor) AS mean, CASE WHEN count(GrowthFactor) >= 2 THEN stddev_samp(GrowthFactor) END AS sd FROM cells
UNION ALL
SELECT 'OxygenSaturation' AS feature, count(OxygenSaturation) AS n, min(OxygenSaturation) AS min, max(OxygenSaturation) AS max, avg(OxygenSaturation) AS mean, CASE WHEN count(OxygenSaturation) >= 2 THEN stddev_samp(OxygenSaturation) END AS sd FROM cells
UNION ALL
SELECT 'Vascularization' AS feature, count(Vascularization) AS n, min(Vascularization) AS min, max(Vascularization) AS max, avg(Vascularization) AS mean, CASE WHEN count(Vascularization) >= 2 THEN stddev_samp(Vascularization) END AS sd FROM cells
UNION ALL
SELECT 'InflammationMarkers' AS feature, count(InflammationMarkers) AS n, min(InflammationMarkers) AS min, max(InflammationMarkers) AS max, avg(InflammationMarkers) AS mean, CASE WHEN count(InflammationMarkers) >= 2 THEN stddev_samp(InflammationMarkers) END AS sd FROM cells
