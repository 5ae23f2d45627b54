-- Type, present and missing counts of every cells column.
SELECT * FROM (VALUES
  ('sample_id', 'bigint', (SELECT count(sample_id) FROM cells), (SELECT count(*) - count(sample_id) FROM cells)),
  ('collected_at', 'timestamp_ntz', (SELECT count(collected_at) FROM cells), (SELECT count(*) - count(collected_at) FROM cells)),
  ('CellSize', 'double', (SELECT count(CellSize) FROM cells), (SELECT count(*) - count(CellSize) FROM cells)),
  ('CellShape', 'double', (SELECT count(CellShape) FROM cells), (SELECT count(*) - count(CellShape) FROM cells)),
  ('NucleusDensity', 'double', (SELECT count(NucleusDensity) FROM cells), (SELECT count(*) - count(NucleusDensity) FROM cells)),
  ('ChromatinTexture', 'double', (SELECT count(ChromatinTexture) FROM cells), (SELECT count(*) - count(ChromatinTexture) FROM cells)),
  ('CytoplasmSize', 'double', (SELECT count(CytoplasmSize) FROM cells), (SELECT count(*) - count(CytoplasmSize) FROM cells)),
  ('CellAdhesion', 'double', (SELECT count(CellAdhesion) FROM cells), (SELECT count(*) - count(CellAdhesion) FROM cells)),
  ('MitosisRate', 'double', (SELECT count(MitosisRate) FROM cells), (SELECT count(*) - count(MitosisRate) FROM cells)),
  ('NuclearMembrane', 'double', (SELECT count(NuclearMembrane) FROM cells), (SELECT count(*) - count(NuclearMembrane) FROM cells)),
  ('GrowthFactor', 'double', (SELECT count(GrowthFactor) FROM cells), (SELECT count(*) - count(GrowthFactor) FROM cells)),
  ('OxygenSaturation', 'double', (SELECT count(OxygenSaturation) FROM cells), (SELECT count(*) - count(OxygenSaturation) FROM cells)),
  ('Vascularization', 'double', (SELECT count(Vascularization) FROM cells), (SELECT count(*) - count(Vascularization) FROM cells)),
  ('InflammationMarkers', 'double', (SELECT count(InflammationMarkers) FROM cells), (SELECT count(*) - count(InflammationMarkers) FROM cells)),
  ('Diagnosis', 'double', (SELECT count(Diagnosis) FROM cells), (SELECT count(*) - count(Diagnosis) FROM cells)),
  ('CellType', 'string', (SELECT count(CellType) FROM cells), (SELECT count(*) - count(CellType) FROM cells)),
  ('GeneticMutation', 'string', (SELECT count(GeneticMutation) FROM cells), (SELECT count(*) - count(GeneticMutation) FROM cells))
) AS t("column", data_type, present, missing)
