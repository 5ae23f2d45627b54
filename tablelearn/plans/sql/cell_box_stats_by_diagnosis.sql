-- Quartiles, 1.5 IQR whiskers and outlier counts per measure and diagnosis.
WITH long AS (
  UNPIVOT (SELECT Diagnosis, CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers FROM cells WHERE Diagnosis IS NOT NULL) ON CellSize, CellShape, NucleusDensity, ChromatinTexture, CytoplasmSize, CellAdhesion, MitosisRate, NuclearMembrane, GrowthFactor, OxygenSaturation, Vascularization, InflammationMarkers INTO NAME feature VALUE v
), q AS (
  SELECT feature, Diagnosis, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY feature, Diagnosis
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.feature, f.Diagnosis, n, q1, median, q3,
       min(v) FILTER (WHERE v >= lo) AS whisker_lo, max(v) FILTER (WHERE v <= hi) AS whisker_hi,
       count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM f JOIN long ON f.feature = long.feature AND f.Diagnosis = long.Diagnosis
GROUP BY f.feature, f.Diagnosis, n, q1, median, q3
