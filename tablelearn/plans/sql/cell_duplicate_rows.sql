-- Groups of identical rows with more than one member.
SELECT sample_id, count(*) AS copies, count(*) - 1 AS surplus FROM cells GROUP BY sample_id, collected_at, CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers, Diagnosis, CellType, GeneticMutation HAVING count(*) > 1
