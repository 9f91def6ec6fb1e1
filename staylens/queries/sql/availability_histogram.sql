SELECT * EXCLUDE (measure) FROM histograms WHERE measure = 'availability_365'
