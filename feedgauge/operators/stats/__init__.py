"""Generic DataFrame statistics: hypothesis tests, quantiles, histograms and likelihood fits."""
