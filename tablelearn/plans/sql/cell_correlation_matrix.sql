-- Pearson r of every ordered pair of measures over rows where both are present.
SELECT 'CellSize' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(CellSize) > 0 THEN 1.0 END AS r FROM cells WHERE CellSize IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, CellShape) / sqrt(var_pop(CellSize) * var_pop(CellShape)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, NucleusDensity) / sqrt(var_pop(CellSize) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, ChromatinTexture) / sqrt(var_pop(CellSize) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, CytoplasmSize) / sqrt(var_pop(CellSize) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, CellAdhesion) / sqrt(var_pop(CellSize) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, MitosisRate) / sqrt(var_pop(CellSize) * var_pop(MitosisRate)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, NuclearMembrane) / sqrt(var_pop(CellSize) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, GrowthFactor) / sqrt(var_pop(CellSize) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, OxygenSaturation) / sqrt(var_pop(CellSize) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, Vascularization) / sqrt(var_pop(CellSize) * var_pop(Vascularization)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'CellSize' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellSize) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellSize, InflammationMarkers) / sqrt(var_pop(CellSize) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE CellSize IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, CellSize) / sqrt(var_pop(CellShape) * var_pop(CellSize)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(CellShape) > 0 THEN 1.0 END AS r FROM cells WHERE CellShape IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, NucleusDensity) / sqrt(var_pop(CellShape) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, ChromatinTexture) / sqrt(var_pop(CellShape) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, CytoplasmSize) / sqrt(var_pop(CellShape) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, CellAdhesion) / sqrt(var_pop(CellShape) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, MitosisRate) / sqrt(var_pop(CellShape) * var_pop(MitosisRate)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, NuclearMembrane) / sqrt(var_pop(CellShape) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, GrowthFactor) / sqrt(var_pop(CellShape) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, OxygenSaturation) / sqrt(var_pop(CellShape) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, Vascularization) / sqrt(var_pop(CellShape) * var_pop(Vascularization)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'CellShape' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellShape) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellShape, InflammationMarkers) / sqrt(var_pop(CellShape) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE CellShape IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, CellSize) / sqrt(var_pop(NucleusDensity) * var_pop(CellSize)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, CellShape) / sqrt(var_pop(NucleusDensity) * var_pop(CellShape)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(NucleusDensity) > 0 THEN 1.0 END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, ChromatinTexture) / sqrt(var_pop(NucleusDensity) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, CytoplasmSize) / sqrt(var_pop(NucleusDensity) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, CellAdhesion) / sqrt(var_pop(NucleusDensity) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, MitosisRate) / sqrt(var_pop(NucleusDensity) * var_pop(MitosisRate)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, NuclearMembrane) / sqrt(var_pop(NucleusDensity) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, GrowthFactor) / sqrt(var_pop(NucleusDensity) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, OxygenSaturation) / sqrt(var_pop(NucleusDensity) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, Vascularization) / sqrt(var_pop(NucleusDensity) * var_pop(Vascularization)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'NucleusDensity' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NucleusDensity) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NucleusDensity, InflammationMarkers) / sqrt(var_pop(NucleusDensity) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE NucleusDensity IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, CellSize) / sqrt(var_pop(ChromatinTexture) * var_pop(CellSize)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, CellShape) / sqrt(var_pop(ChromatinTexture) * var_pop(CellShape)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, NucleusDensity) / sqrt(var_pop(ChromatinTexture) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(ChromatinTexture) > 0 THEN 1.0 END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, CytoplasmSize) / sqrt(var_pop(ChromatinTexture) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, CellAdhesion) / sqrt(var_pop(ChromatinTexture) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, MitosisRate) / sqrt(var_pop(ChromatinTexture) * var_pop(MitosisRate)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, NuclearMembrane) / sqrt(var_pop(ChromatinTexture) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, GrowthFactor) / sqrt(var_pop(ChromatinTexture) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, OxygenSaturation) / sqrt(var_pop(ChromatinTexture) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, Vascularization) / sqrt(var_pop(ChromatinTexture) * var_pop(Vascularization)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'ChromatinTexture' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(ChromatinTexture) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(ChromatinTexture, InflammationMarkers) / sqrt(var_pop(ChromatinTexture) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE ChromatinTexture IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, CellSize) / sqrt(var_pop(CytoplasmSize) * var_pop(CellSize)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, CellShape) / sqrt(var_pop(CytoplasmSize) * var_pop(CellShape)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, NucleusDensity) / sqrt(var_pop(CytoplasmSize) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, ChromatinTexture) / sqrt(var_pop(CytoplasmSize) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(CytoplasmSize) > 0 THEN 1.0 END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, CellAdhesion) / sqrt(var_pop(CytoplasmSize) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, MitosisRate) / sqrt(var_pop(CytoplasmSize) * var_pop(MitosisRate)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, NuclearMembrane) / sqrt(var_pop(CytoplasmSize) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, GrowthFactor) / sqrt(var_pop(CytoplasmSize) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, OxygenSaturation) / sqrt(var_pop(CytoplasmSize) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, Vascularization) / sqrt(var_pop(CytoplasmSize) * var_pop(Vascularization)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'CytoplasmSize' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CytoplasmSize) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CytoplasmSize, InflammationMarkers) / sqrt(var_pop(CytoplasmSize) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE CytoplasmSize IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, CellSize) / sqrt(var_pop(CellAdhesion) * var_pop(CellSize)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, CellShape) / sqrt(var_pop(CellAdhesion) * var_pop(CellShape)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, NucleusDensity) / sqrt(var_pop(CellAdhesion) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, ChromatinTexture) / sqrt(var_pop(CellAdhesion) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, CytoplasmSize) / sqrt(var_pop(CellAdhesion) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(CellAdhesion) > 0 THEN 1.0 END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, MitosisRate) / sqrt(var_pop(CellAdhesion) * var_pop(MitosisRate)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, NuclearMembrane) / sqrt(var_pop(CellAdhesion) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, GrowthFactor) / sqrt(var_pop(CellAdhesion) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, OxygenSaturation) / sqrt(var_pop(CellAdhesion) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, Vascularization) / sqrt(var_pop(CellAdhesion) * var_pop(Vascularization)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'CellAdhesion' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(CellAdhesion) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CellAdhesion, InflammationMarkers) / sqrt(var_pop(CellAdhesion) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE CellAdhesion IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, CellSize) / sqrt(var_pop(MitosisRate) * var_pop(CellSize)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, CellShape) / sqrt(var_pop(MitosisRate) * var_pop(CellShape)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, NucleusDensity) / sqrt(var_pop(MitosisRate) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, ChromatinTexture) / sqrt(var_pop(MitosisRate) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, CytoplasmSize) / sqrt(var_pop(MitosisRate) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, CellAdhesion) / sqrt(var_pop(MitosisRate) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(MitosisRate) > 0 THEN 1.0 END AS r FROM cells WHERE MitosisRate IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, NuclearMembrane) / sqrt(var_pop(MitosisRate) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, GrowthFactor) / sqrt(var_pop(MitosisRate) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, OxygenSaturation) / sqrt(var_pop(MitosisRate) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, Vascularization) / sqrt(var_pop(MitosisRate) * var_pop(Vascularization)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'MitosisRate' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(MitosisRate) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(MitosisRate, InflammationMarkers) / sqrt(var_pop(MitosisRate) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE MitosisRate IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, CellSize) / sqrt(var_pop(NuclearMembrane) * var_pop(CellSize)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, CellShape) / sqrt(var_pop(NuclearMembrane) * var_pop(CellShape)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, NucleusDensity) / sqrt(var_pop(NuclearMembrane) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, ChromatinTexture) / sqrt(var_pop(NuclearMembrane) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, CytoplasmSize) / sqrt(var_pop(NuclearMembrane) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, CellAdhesion) / sqrt(var_pop(NuclearMembrane) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, MitosisRate) / sqrt(var_pop(NuclearMembrane) * var_pop(MitosisRate)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(NuclearMembrane) > 0 THEN 1.0 END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, GrowthFactor) / sqrt(var_pop(NuclearMembrane) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, OxygenSaturation) / sqrt(var_pop(NuclearMembrane) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, Vascularization) / sqrt(var_pop(NuclearMembrane) * var_pop(Vascularization)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'NuclearMembrane' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(NuclearMembrane) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(NuclearMembrane, InflammationMarkers) / sqrt(var_pop(NuclearMembrane) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE NuclearMembrane IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, CellSize) / sqrt(var_pop(GrowthFactor) * var_pop(CellSize)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, CellShape) / sqrt(var_pop(GrowthFactor) * var_pop(CellShape)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, NucleusDensity) / sqrt(var_pop(GrowthFactor) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, ChromatinTexture) / sqrt(var_pop(GrowthFactor) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, CytoplasmSize) / sqrt(var_pop(GrowthFactor) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, CellAdhesion) / sqrt(var_pop(GrowthFactor) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, MitosisRate) / sqrt(var_pop(GrowthFactor) * var_pop(MitosisRate)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, NuclearMembrane) / sqrt(var_pop(GrowthFactor) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(GrowthFactor) > 0 THEN 1.0 END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, OxygenSaturation) / sqrt(var_pop(GrowthFactor) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, Vascularization) / sqrt(var_pop(GrowthFactor) * var_pop(Vascularization)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'GrowthFactor' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(GrowthFactor) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(GrowthFactor, InflammationMarkers) / sqrt(var_pop(GrowthFactor) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE GrowthFactor IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, CellSize) / sqrt(var_pop(OxygenSaturation) * var_pop(CellSize)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, CellShape) / sqrt(var_pop(OxygenSaturation) * var_pop(CellShape)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, NucleusDensity) / sqrt(var_pop(OxygenSaturation) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, ChromatinTexture) / sqrt(var_pop(OxygenSaturation) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, CytoplasmSize) / sqrt(var_pop(OxygenSaturation) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, CellAdhesion) / sqrt(var_pop(OxygenSaturation) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, MitosisRate) / sqrt(var_pop(OxygenSaturation) * var_pop(MitosisRate)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, NuclearMembrane) / sqrt(var_pop(OxygenSaturation) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, GrowthFactor) / sqrt(var_pop(OxygenSaturation) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(OxygenSaturation) > 0 THEN 1.0 END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, Vascularization) / sqrt(var_pop(OxygenSaturation) * var_pop(Vascularization)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'OxygenSaturation' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(OxygenSaturation) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(OxygenSaturation, InflammationMarkers) / sqrt(var_pop(OxygenSaturation) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE OxygenSaturation IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, CellSize) / sqrt(var_pop(Vascularization) * var_pop(CellSize)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, CellShape) / sqrt(var_pop(Vascularization) * var_pop(CellShape)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, NucleusDensity) / sqrt(var_pop(Vascularization) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, ChromatinTexture) / sqrt(var_pop(Vascularization) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, CytoplasmSize) / sqrt(var_pop(Vascularization) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, CellAdhesion) / sqrt(var_pop(Vascularization) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, MitosisRate) / sqrt(var_pop(Vascularization) * var_pop(MitosisRate)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, NuclearMembrane) / sqrt(var_pop(Vascularization) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, GrowthFactor) / sqrt(var_pop(Vascularization) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, OxygenSaturation) / sqrt(var_pop(Vascularization) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(Vascularization) > 0 THEN 1.0 END AS r FROM cells WHERE Vascularization IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'Vascularization' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(Vascularization) > 0 AND var_pop(InflammationMarkers) > 0 THEN greatest(-1.0, least(1.0, covar_pop(Vascularization, InflammationMarkers) / sqrt(var_pop(Vascularization) * var_pop(InflammationMarkers)))) END AS r FROM cells WHERE Vascularization IS NOT NULL AND InflammationMarkers IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'CellSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(CellSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, CellSize) / sqrt(var_pop(InflammationMarkers) * var_pop(CellSize)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND CellSize IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'CellShape' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(CellShape) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, CellShape) / sqrt(var_pop(InflammationMarkers) * var_pop(CellShape)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND CellShape IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'NucleusDensity' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(NucleusDensity) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, NucleusDensity) / sqrt(var_pop(InflammationMarkers) * var_pop(NucleusDensity)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND NucleusDensity IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'ChromatinTexture' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(ChromatinTexture) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, ChromatinTexture) / sqrt(var_pop(InflammationMarkers) * var_pop(ChromatinTexture)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND ChromatinTexture IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'CytoplasmSize' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(CytoplasmSize) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, CytoplasmSize) / sqrt(var_pop(InflammationMarkers) * var_pop(CytoplasmSize)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND CytoplasmSize IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'CellAdhesion' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(CellAdhesion) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, CellAdhesion) / sqrt(var_pop(InflammationMarkers) * var_pop(CellAdhesion)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND CellAdhesion IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'MitosisRate' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(MitosisRate) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, MitosisRate) / sqrt(var_pop(InflammationMarkers) * var_pop(MitosisRate)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND MitosisRate IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'NuclearMembrane' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(NuclearMembrane) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, NuclearMembrane) / sqrt(var_pop(InflammationMarkers) * var_pop(NuclearMembrane)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND NuclearMembrane IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'GrowthFactor' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(GrowthFactor) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, GrowthFactor) / sqrt(var_pop(InflammationMarkers) * var_pop(GrowthFactor)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND GrowthFactor IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'OxygenSaturation' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(OxygenSaturation) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, OxygenSaturation) / sqrt(var_pop(InflammationMarkers) * var_pop(OxygenSaturation)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND OxygenSaturation IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'Vascularization' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(Vascularization) > 0 THEN greatest(-1.0, least(1.0, covar_pop(InflammationMarkers, Vascularization) / sqrt(var_pop(InflammationMarkers) * var_pop(Vascularization)))) END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND Vascularization IS NOT NULL
UNION ALL
SELECT 'InflammationMarkers' AS col_a, 'InflammationMarkers' AS col_b, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_pop(InflammationMarkers) > 0 AND var_pop(InflammationMarkers) > 0 THEN 1.0 END AS r FROM cells WHERE InflammationMarkers IS NOT NULL AND InflammationMarkers IS NOT NULL
