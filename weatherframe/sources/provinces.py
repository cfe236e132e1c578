"""Built-in province sites, used by default when a job is not given a site table."""

from pyspark.sql import DataFrame, SparkSession

from weatherframe.operators.frames import literal_dataframe
from weatherframe.sources.tables import SCHEMAS

# Vietnam's 63 provinces with a representative latitude and longitude for each, in alphabetical
# order. Nearest-site ties are broken in favor of the site listed first.
_PROVINCE_SITES = (
    ("An Giang", 10.5216, 105.1259),
    ("Bà Rịa - Vũng Tàu", 10.4973, 107.1683),
    ("Bạc Liêu", 9.2941, 105.7278),
    ("Bắc Giang", 21.2731, 106.1946),
    ("Bắc Kạn", 22.1470, 105.8348),
    ("Bắc Ninh", 21.1861, 106.0763),
    ("Bến Tre", 10.2385, 106.3774),
    ("Bình Dương", 11.1661, 106.6263),
    ("Bình Định", 13.7820, 109.2197),
    ("Bình Phước", 11.7517, 106.9230),
    ("Bình Thuận", 10.9333, 108.1000),
    ("Cà Mau", 8.9114, 105.1500),
    ("Cao Bằng", 22.6667, 106.2500),
    ("Cần Thơ", 10.0222, 105.7145),
    ("Đà Nẵng", 16.0544, 108.2022),
    ("Đắk Lắk", 12.6667, 108.0333),
    ("Đắk Nông", 12.0000, 107.6917),
    ("Điện Biên", 21.3833, 103.0167),
    ("Đồng Nai", 10.9412, 106.8202),
    ("Đồng Tháp", 10.4608, 105.6358),
    ("Gia Lai", 13.9833, 108.0000),
    ("Hà Giang", 22.8167, 104.9833),
    ("Hà Nam", 20.5312, 105.9234),
    ("Hà Nội", 21.0285, 105.8542),
    ("Hà Tĩnh", 18.3333, 105.9000),
    ("Hải Dương", 20.9388, 106.3214),
    ("Hải Phòng", 20.8449, 106.6881),
    ("Hậu Giang", 9.7828, 105.4711),
    ("Hòa Bình", 20.8167, 105.3333),
    ("Hưng Yên", 20.6483, 106.0506),
    ("Khánh Hòa", 12.2388, 109.1967),
    ("Kiên Giang", 10.0125, 105.0809),
    ("Kon Tum", 14.3500, 108.0000),
    ("Lai Châu", 22.3833, 103.4500),
    ("Lạng Sơn", 21.8478, 106.7581),
    ("Lào Cai", 22.4833, 103.9667),
    ("Lâm Đồng", 11.9465, 108.4419),
    ("Long An", 10.5333, 106.4000),
    ("Nam Định", 20.4333, 106.1667),
    ("Nghệ An", 18.6667, 105.6667),
    ("Ninh Bình", 20.2539, 105.9750),
    ("Ninh Thuận", 11.5667, 108.9833),
    ("Phú Thọ", 21.3333, 105.2167),
    ("Phú Yên", 13.0833, 109.3000),
    ("Quảng Bình", 17.4833, 106.6000),
    ("Quảng Nam", 15.5833, 108.0000),
    ("Quảng Ngãi", 15.1167, 108.8000),
    ("Quảng Ninh", 20.9500, 107.0833),
    ("Quảng Trị", 16.7500, 107.1833),
    ("Sóc Trăng", 9.6000, 105.9667),
    ("Sơn La", 21.3333, 103.9000),
    ("Tây Ninh", 11.3000, 106.1000),
    ("Thái Bình", 20.4500, 106.3333),
    ("Thái Nguyên", 21.5942, 105.8482),
    ("Thanh Hóa", 19.8000, 105.7667),
    ("Thừa Thiên Huế", 16.4667, 107.5833),
    ("Tiền Giang", 10.3541, 106.3571),
    ("Hồ Chí Minh", 10.7626, 106.6602),
    ("Trà Vinh", 9.9333, 106.3500),
    ("Tuyên Quang", 21.8167, 105.2167),
    ("Vĩnh Long", 10.2500, 105.9667),
    ("Vĩnh Phúc", 21.3000, 105.6000),
    ("Yên Bái", 21.7167, 104.8833),
)


def create_provinces_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the built-in sites with the ``provinces`` table schema."""
    sites = (
        {
            "site_ord": position,
            "province": name,
            "site_lat": latitude,
            "site_lon": longitude,
        }
        for position, (name, latitude, longitude) in enumerate(_PROVINCE_SITES)
    )
    return literal_dataframe(spark, sites, SCHEMAS["provinces"])
