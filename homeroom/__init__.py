"""Student retention analytics on Spark: predict and explain attrition within the school year."""
