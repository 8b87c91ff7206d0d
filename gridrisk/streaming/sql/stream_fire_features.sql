-- Once the stream is drained, the table holds the features of all fires.
SELECT * FROM fire_features
