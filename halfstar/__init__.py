"""halfstar: ratings analytics on Spark.

Loads rating exports and item catalogs, cleans and splits them repeatably,
profiles activity and genre effects, fits regularized item and user effects with
a low-rank SVD correction, and tunes and compares the models by RMSE. Every
operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
