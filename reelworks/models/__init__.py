"""Models for revenue, hit prediction, genre classification and segmentation."""
