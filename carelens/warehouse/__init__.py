"""Jobs that build and maintain the warehouse: the raw, staging and mart layers, plus views and exports."""
