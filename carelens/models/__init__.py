"""Predictive models for no-show risk, demand, wait times, patient segmentation and overbooking."""
