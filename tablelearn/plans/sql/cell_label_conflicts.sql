-- Samples whose complete measures and categories match a group with more than one diagnosis.
WITH c AS (SELECT * FROM cells WHERE CellSize IS NOT NULL AND CellShape IS NOT NULL AND NucleusDensity IS NOT NULL AND ChromatinTexture IS NOT NULL AND CytoplasmSize IS NOT NULL AND CellAdhesion IS NOT NULL AND MitosisRate IS NOT NULL AND NuclearMembrane IS NOT NULL AND GrowthFactor IS NOT NULL AND OxygenSaturation IS NOT NULL AND Vascularization IS NOT NULL AND InflammationMarkers IS NOT NULL AND CellType IS NOT NULL AND GeneticMutation IS NOT NULL),
g AS (
  SELECT CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers, CellType, GeneticMutation, count(*) AS group_rows, count(DISTINCT Diagnosis) AS n_labels
  FROM c GROUP BY CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers, CellType, GeneticMutation HAVING count(DISTINCT Diagnosis) > 1
)
SELECT DISTINCT c.sample_id, c.Diagnosis, g.group_rows, g.n_labels FROM c JOIN g ON c.CellSize = g.CellSize AND c.CellShape = g.CellShape AND c.NucleusDensity = g.NucleusDensity AND c.ChromatinTexture = g.ChromatinTexture AND c.CytoplasmSize = g.CytoplasmSize AND c.CellAdhesion = g.CellAdhesion AND c.MitosisRate = g.MitosisRate AND c.NuclearMembrane = g.NuclearMembrane AND c.GrowthFactor = g.GrowthFactor AND c.OxygenSaturation = g.OxygenSaturation AND c.Vascularization = g.Vascularization AND c.InflammationMarkers = g.InflammationMarkers AND c.CellType = g.CellType AND c.GeneticMutation = g.GeneticMutation
