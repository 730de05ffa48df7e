"""Generic DataFrame operators for dimensional modelling, independent of the review site's tables."""
