"""The random forest that predicts eligibility for financial aid."""
