"""Models trained on the extracts: dwell time, gate volume forecasting, stack clustering and anomaly detection."""
